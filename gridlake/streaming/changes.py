"""Change capture as streams: landing the captured changes, and keeping a
current-state table up to date as they arrive.

Change records are read by a file source in arrival order.  Every
micro-batch is written with ``foreachBatch`` into a folder named by its
batch id, replacing that folder if the batch runs again after a failure, so
a restart never writes a change twice; the checkpoint makes the source
resume after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators.changes import (
    CONTRACT_TIE_ORDER,
    CONTRACT_VALUE_COLUMNS,
    conformed_contract_state,
    latest_of,
)
from gridlake.plans.lake import land_table
from gridlake.schemas import CHANGE_COLUMNS, LANDING_SCHEMAS
from gridlake.sources.files import CSV_READ_OPTIONS, LANDING_WRITE_OPTIONS
from gridlake.streaming.layers import complete_layers, layer_folder

# Layout of a landed contract change record: the change columns, then the contract row.
CONTRACT_CHANGE_SCHEMA = CHANGE_COLUMNS + ", " + LANDING_SCHEMAS["contract"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def file_stream(spark: SparkSession, source: str, schema: str, fmt: str, file_glob: str | None,
                max_files_per_trigger: int | None) -> DataFrame:
    """The files of a folder as a stream, in arrival order."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(source)


def run_stream(query, until_done: bool):
    """Waits for a stream that ends by itself; returns the query."""
    if until_done:
        query.awaitTermination()
    return query


def stream_changes_to_landing(spark: SparkSession, snapshot: DataFrame, source: str, landing: str, checkpoint: str,
                              fmt: str = "parquet", file_glob: str | None = None,
                              max_files_per_trigger: int | None = None, until_done: bool = True):
    """Full load of ``snapshot`` into ``<landing>/full`` (once: a restart finds
    it done), then every change record appended as delivered under
    ``<landing>/changes/batch=<id>``, all as CSV with a header and the
    columns of ``CONTRACT_CHANGE_SCHEMA`` (``op``, ``seq``, ``commit_ts``
    NULL for full-load rows).  Returns the streaming query."""
    if not _exists(spark, f"{landing}/full/_SUCCESS"):
        land_table(snapshot.select(F.lit(None).cast("string").alias("op"), F.lit(None).cast("bigint").alias("seq"),
                                   F.lit(None).cast("timestamp").alias("commit_ts"), *snapshot.columns),
                   f"{landing}/full")
    changes = file_stream(spark, source, CONTRACT_CHANGE_SCHEMA, fmt, file_glob, max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        land_table(batch, f"{landing}/changes/batch={batch_id}")

    writer = changes.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    return run_stream(writer.start(), until_done)


def read_landed_changes(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed row (full load and changes) with the landing column types."""
    return spark.read.options(**CSV_READ_OPTIONS).option("recursiveFileLookup", "true") \
        .option("timestampFormat", LANDING_WRITE_OPTIONS["timestampFormat"]).schema(CONTRACT_CHANGE_SCHEMA).csv(landing)


# The state folder holds ``compact=<n>`` folders (every key's winning version,
# delete markers included, after batch n-1; ``compact=0`` is the full load)
# and ``batch=<id>`` folders (the change records of micro-batch id).  The
# current state is the winner per key over the latest complete compaction and
# the batches after it.  A micro-batch only appends its own rows, so its cost
# follows its size, not the table's; every ``compact_every`` batches the
# winners are written out again so reads stay short.


def _versions_through(spark: SparkSession, state: str, last_batch: int | None,
                      columns: Sequence[str]) -> DataFrame:
    """Every stored version needed to know the state after ``last_batch``
    (all batches when None): the latest compaction not after it, then the
    batches from that compaction on."""
    compactions = [c for c in complete_layers(spark, state, "compact") if last_batch is None or c <= last_batch + 1]
    base = compactions[-1]
    batches = [b for b in complete_layers(spark, state, "batch") if b >= base and (last_batch is None or b <= last_batch)]
    paths = [layer_folder(state, "compact", base)] + [layer_folder(state, "batch", b) for b in batches]
    return spark.read.parquet(*paths).select("op", "seq", *columns)


def stream_apply_changes(spark: SparkSession, snapshot: DataFrame, source: str, state: str, checkpoint: str,
                         keys: Sequence[str] = ("contract_no",), columns: Sequence[str] = CONTRACT_VALUE_COLUMNS,
                         tie_order: Sequence[str] = CONTRACT_TIE_ORDER, fmt: str = "parquet",
                         file_glob: str | None = None, max_files_per_trigger: int | None = None,
                         until_done: bool = True, compact_every: int = 10):
    """Keeps the current state of a keyed table while change records stream
    in.  The highest sequence number per key wins; delete markers stay in
    the stored versions with their sequence number, so an older change
    arriving later cannot bring a row back and a redelivered change changes
    nothing.  Each micro-batch writes only its own rows, into a folder named
    by its batch id (a rerun after a failure replaces it); every
    ``compact_every`` batches the winners are compacted.  Restarting at any
    point reaches the same state."""
    if not complete_layers(spark, state, "compact"):
        full_load = snapshot.select(F.lit("I").alias("op"), F.lit(0).cast("bigint").alias("seq"), *columns)
        latest_of(full_load, keys, columns, tie_order).write.mode("overwrite").parquet(layer_folder(state, "compact", 0))
    changes = file_stream(spark, source, CONTRACT_CHANGE_SCHEMA, fmt, file_glob, max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select("op", F.col("seq").cast("bigint").alias("seq"), *columns) \
            .write.mode("overwrite").parquet(layer_folder(state, "batch", batch_id))
        if (batch_id + 1) % compact_every == 0:
            winners = latest_of(_versions_through(spark, state, batch_id, columns), keys, columns, tie_order)
            winners.write.mode("overwrite").parquet(layer_folder(state, "compact", batch_id + 1))

    writer = changes.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    return run_stream(writer.start(), until_done)


def read_current_state(spark: SparkSession, state: str, keys: Sequence[str] = ("contract_no",),
                       columns: Sequence[str] = CONTRACT_VALUE_COLUMNS,
                       tie_order: Sequence[str] = CONTRACT_TIE_ORDER) -> DataFrame:
    """The state as stored now, without deleted keys, conformed, with ``last_seq``."""
    current = latest_of(_versions_through(spark, state, None, columns), keys, columns, tie_order)
    return conformed_contract_state(current.where(F.col("op") != "D"))


# Landed contract rows followed by every delivered change, as DuckDB SQL over the given tables.
CHANGES_TO_LANDING_SQL = """
SELECT CAST(NULL AS VARCHAR) AS op, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMPTZ) AS commit_ts,
       business_partner_no, contract_no, contract_type, contract_start_date, contract_end_date, contract_ebill_flag
FROM contract
UNION ALL
SELECT op, seq, commit_ts, business_partner_no, contract_no, contract_type, contract_start_date, contract_end_date,
       contract_ebill_flag
FROM contract_changes
"""
