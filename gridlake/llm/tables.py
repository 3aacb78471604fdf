"""Writing intermediate tables once, so that later steps read them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridlake.plans.workspace import run_folder

Save = Callable[[DataFrame, str], DataFrame]

# folders written since the start of each step that removes what it saves
_written: list[list[str]] = [[]]


def _save(df: DataFrame, name: str, among: list[str]) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    among.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the session's shared folder
    and read back.  A lost executor costs a re-read of files, not the steps that
    led to them."""
    return _save(df, name, _written[-1])


@contextmanager
def only_for_now(spark: SparkSession) -> Iterator[Save]:
    """The tables that are ``saved`` within it are removed at its end.  It gives
    a function like ``saved`` for those that are to stay."""
    outside = _written[-1]
    _written.append([])
    try:
        yield lambda df, name: _save(df, name, outside)
    finally:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        for folder in map(hadoop.Path, _written.pop()):
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
