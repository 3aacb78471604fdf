"""Streams run in portions with restarts between them must end where the
batch operators end, with nothing lost or written twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlake.operators import changes as chg
from gridlake.operators.conform import conform
from gridlake.sources.tables import read_landing, read_table
from gridlake.streaming.changes import (
    read_current_state,
    read_landed_changes,
    stream_apply_changes,
    stream_changes_to_landing,
)
from gridlake.streaming.conform import stream_conform
from tests.oracle import assert_same_rows, rows_of_spark

PORTIONS = 3


def _portion_writer(df, fmt="parquet"):
    """Splits rows in their stored order into PORTIONS consecutive slices."""
    numbered = df.withColumn("_pos", F.monotonically_increasing_id())
    total = numbered.count()
    bounds = [total * i // PORTIONS for i in range(PORTIONS + 1)]
    ordered = numbered.withColumn("_rank", F.row_number().over(Window.orderBy("_pos")) - 1)

    def write(i, folder):
        part = ordered.where((F.col("_rank") >= bounds[i]) & (F.col("_rank") < bounds[i + 1])).drop("_pos", "_rank")
        part.coalesce(1).write.mode("overwrite").format(fmt).save(f"{folder}/p{i}")

    return write


def test_stream_conform_survives_restarts(spark, odd, scratch):
    billing = read_landing(spark, odd, "billing")
    write = _portion_writer(billing)
    target, ck = f"{scratch}/trusted", f"{scratch}/ck"
    for i in range(PORTIONS):
        write(i, f"{scratch}/src")
        stream_conform(spark, "billing", f"{scratch}/src/*", target, ck, fmt="parquet")
    stream_conform(spark, "billing", f"{scratch}/src/*", target, ck, fmt="parquet")
    got = spark.read.parquet(target)
    assert got.columns == conform(billing, "billing").columns
    assert_same_rows(rows_of_spark(got), rows_of_spark(conform(billing, "billing")))


def test_stream_conform_keeps_full_schema_for_empty_columns(spark, sf0001, scratch):
    billing = read_landing(spark, sf0001, "billing").withColumn("billing_kwh", F.lit(None).cast("string"))
    billing.write.parquet(f"{scratch}/src/p0")
    stream_conform(spark, "billing", f"{scratch}/src/*", f"{scratch}/t", f"{scratch}/ck", fmt="parquet")
    out = spark.read.parquet(f"{scratch}/t")
    assert "b_billing_kwh" in out.columns and out.where(F.col("b_billing_kwh").isNotNull()).count() == 0


def test_changes_to_landing_survive_restarts(spark, odd, scratch):
    contract = read_landing(spark, odd, "contract")
    changes = read_table(spark, odd, "contract_changes")
    write = _portion_writer(changes)
    landing, ck = f"{scratch}/landing", f"{scratch}/ck"
    for i in range(PORTIONS):
        write(i, f"{scratch}/src")
        stream_changes_to_landing(spark, contract, f"{scratch}/src/*", landing, ck)
    stream_changes_to_landing(spark, contract, f"{scratch}/src/*", landing, ck)
    got = read_landed_changes(spark, landing)
    expected = contract.select(F.lit(None).cast("string").alias("op"), F.lit(None).cast("bigint").alias("seq"),
                               F.lit(None).cast("timestamp").alias("commit_ts"), *contract.columns) \
        .unionByName(changes.select(*got.columns))
    assert got.count() == contract.count() + changes.count()
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_streamed_state_equals_batch_state(spark, odd, scratch):
    contract = read_landing(spark, odd, "contract")
    changes = read_table(spark, odd, "contract_changes")
    write = _portion_writer(changes)
    state, ck = f"{scratch}/state", f"{scratch}/ck"
    for i in range(PORTIONS):
        write(i, f"{scratch}/src")
        stream_apply_changes(spark, contract, f"{scratch}/src/*", state, ck, max_files_per_trigger=1,
                             compact_every=2)
    stream_apply_changes(spark, contract, f"{scratch}/src/*", state, ck, compact_every=2)
    assert_same_rows(rows_of_spark(read_current_state(spark, state)),
                     rows_of_spark(chg.apply_contract_changes(contract, changes)))


def test_late_update_after_delete_stays_deleted(spark, scratch):
    cols = "op string, seq bigint, commit_ts timestamp, business_partner_no bigint, contract_no bigint, " \
           "contract_type string, contract_start_date string, contract_end_date string, contract_ebill_flag bigint"
    ts = dt.datetime(2024, 1, 1)
    row = ("2020-01-01", "9999-01-01", 1)
    first = spark.createDataFrame([("I", 1, ts, 1, 7, "a", *row), ("D", 3, ts, 1, 7, "a", *row)], cols)
    late = spark.createDataFrame([("U", 2, ts, 1, 7, "b", *row), ("D", 3, ts, 1, 7, "a", *row)], cols)
    snapshot = spark.createDataFrame([], ", ".join(cols.split(", ")[3:]))
    first.write.parquet(f"{scratch}/src/p0")
    stream_apply_changes(spark, snapshot, f"{scratch}/src/*", f"{scratch}/state", f"{scratch}/ck")
    late.write.parquet(f"{scratch}/src/p1")
    stream_apply_changes(spark, snapshot, f"{scratch}/src/*", f"{scratch}/state", f"{scratch}/ck")
    assert read_current_state(spark, f"{scratch}/state").count() == 0
