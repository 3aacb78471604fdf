"""Landing, trusted and refined zones, catalog registration, replication,
JDBC loads and per-day exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlake.plans import jobs

CASES = ["snapshot_to_landing", "landing_to_trusted", "build_lake", "register_zone_tables", "daily_activity_index",
         "activities_by_day_folders"]


def test_day_folders_prune(spark, sf001):
    df = jobs.activities_by_day_folders(spark, sf001)
    one_day = df.where((F.col("year") == 2020) & (F.col("month") == 3) & (F.col("day") == 2))
    expected = df.where(F.col("activity_date") == F.lit("2020-03-02").cast("date")).count()
    assert one_day.count() == expected
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_landing_csv_keeps_values_exactly(spark, scratch):
    from gridlake.sources.files import scan_csv, write_landing_csv

    rows = [(1, " padded ", ""), (2, None, 'say "hi", then\nleave'), (3, "0042", None)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    write_landing_csv(df, f"{scratch}/t")
    back = sorted(tuple(r) for r in scan_csv(spark, f"{scratch}/t", df.schema).collect())
    assert back == sorted(rows)
