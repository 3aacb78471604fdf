"""Reading the landed operational tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table.  Only the columns of the
known landing schema are selected, so Parquet reads no other column, and
Catalyst prunes further when a query uses fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators.conform import conform
from gridlake.schemas import LANDING_SCHEMAS, OPERATIONAL_TABLES, landing_schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as stored, all columns, in stored order."""
    return spark.read.parquet(table_path(root, name))


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed operational table with the landing column order and types.

    The schema is given, so no job runs to read file footers first."""
    if name not in LANDING_SCHEMAS:
        return read_table(spark, root, name)
    return spark.read.schema(landing_schema(name)).parquet(table_path(root, name))


def read_conformed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table conformed to its trusted form (full schema, nothing dropped)."""
    return conform(read_landing(spark, root, name), name)


def read_conformed_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Conformed frames of several operational tables, keyed by landing name."""
    return {n: read_conformed(spark, root, n) for n in (names or OPERATIONAL_TABLES)}


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """The folder to stream a table from and the file name to pick there: a
    table that is a folder of files is streamed whole, a single file is picked
    out of ``root``."""
    path = table_path(root, name)
    files = spark.read.schema("_ string").parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    return (root, f"{name}.parquet") if single else (path, None)
