"""Jobs that stream landed tables, on tables stored as one file and as folders of files."""

from __future__ import annotations

import pytest

from gridlake.plans import jobs


@pytest.fixture(scope="module")
def as_folders(spark, data_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("billing", "contract", "contract_changes"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [jobs.stream_conform_billing, jobs.stream_changes_to_landing, jobs.stream_apply_contract_changes])
def test_folder_gives_the_rows_of_a_single_file(spark, sf0001, as_folders, job):
    one, many = job(spark, sf0001), job(spark, as_folders)
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).isEmpty()
