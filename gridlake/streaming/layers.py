"""Keyed tables that streams maintain in layers.

A table is a folder of ``compact=<n>`` folders, which hold every key's rows as
they were before micro-batch n (``compact=0`` is the start), and
``batch=<id>`` folders, which hold the rows of the keys that micro-batch id
changed.  A key's current rows are those of its highest layer.  A micro-batch
writes only what it changed, into a folder named by its id that a rerun after a
failure replaces, so a restart at any point reaches the same table.  Readers see
complete layers only; the table can be read at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def layer_folder(table: str, kind: str, n: int) -> str:
    return f"{table}/{kind}={n:012d}"


def complete_layers(spark: SparkSession, table: str, kind: str) -> list[int]:
    """Numbers of the complete ``kind=<n>`` folders under ``table``, ascending."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(kind + "=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


class LayeredTable:
    """One such table; all rows of a key in ``keys`` are replaced together."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str]):
        self.spark, self.folder, self.keys = spark, folder, keys

    def started(self) -> bool:
        return bool(complete_layers(self.spark, self.folder, "compact"))

    def start(self, rows: DataFrame) -> None:
        self._write(rows, "compact", 0, -1)

    def change(self, rows: DataFrame, batch_id: int) -> None:
        """Replaces the rows of every key in ``rows``."""
        self._write(rows, "batch", batch_id, batch_id)

    def compact(self, batch_id: int) -> None:
        """Writes all current rows after ``batch_id`` as one new layer."""
        self._write(self.rows(batch_id + 1), "compact", batch_id + 1, batch_id)

    def rows(self, before: int | None = None) -> DataFrame:
        """The current rows, or those before micro-batch ``before``."""
        base = [n for n in complete_layers(self.spark, self.folder, "compact") if before is None or n <= before][-1]
        batches = [n for n in complete_layers(self.spark, self.folder, "batch") if n >= base and (before is None or n < before)]
        first = layer_folder(self.folder, "compact", base)
        schema = self.spark.read.parquet(first).schema
        layers = self.spark.read.schema(schema).parquet(first, *(layer_folder(self.folder, "batch", n) for n in batches))
        newest = F.max("layer").over(Window.partitionBy(*self.keys))
        return layers.withColumn("newest", newest).where("layer = newest").drop("layer", "newest") if batches else layers.drop("layer")

    def _write(self, rows: DataFrame, kind: str, n: int, layer: int) -> None:
        rows.withColumn("layer", F.lit(layer).cast("long")).write.mode("overwrite").parquet(layer_folder(self.folder, kind, n))
