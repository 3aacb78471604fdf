"""Incremental landing-to-trusted conversion with Structured Streaming.

A file source remembers in its checkpoint which files it has converted, so
each run appends only new landing data; the Parquet file sink commits every
micro-batch atomically, so a stop or crash at any point neither loses nor
repeats rows.  The conform mapping always yields its full schema, so a
portion whose column is entirely NULL cannot drop or change that column.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from gridlake.operators.conform import conform
from gridlake.schemas import landing_schema
from gridlake.sources.files import CSV_READ_OPTIONS


def stream_conform(spark: SparkSession, table: str, source: str, target: str, checkpoint: str,
                   fmt: str = "csv", file_glob: str | None = None, max_files_per_trigger: int | None = None,
                   until_done: bool = True):
    """Converts landed files of ``table`` under ``source`` into the trusted
    Parquet folder ``target``.  With ``until_done`` the query processes the
    files present at its start and stops (``availableNow``); otherwise it
    keeps running and the caller stops it.  Returns the streaming query."""
    reader = spark.readStream.schema(landing_schema(table))
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = conform(reader.format(fmt).load(source), table).writeStream.format("parquet") \
        .option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start(target)
    if until_done:
        query.awaitTermination()
    return query
