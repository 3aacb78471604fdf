"""The customer attribute table, kept current while contract changes, bills and
payments stream in.

Sums and counts of bills and payments only ever grow, so a portion adds its own
to the customers it names.  Contracts can also be taken back: a change may
close, delete or move a contract.  The contract columns of its former and its
new customer are therefore summarised again from the current contracts.  No
portion reads earlier bills or payments.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators.attributes import ATTRIBUTE_COLUMNS, KEY, contract_summary, customer_attributes
from gridlake.operators.changes import (
    CONTRACT_TIE_ORDER,
    CONTRACT_VALUE_COLUMNS,
    conformed_contract_state,
    latest_of,
    state_as_contract_table,
)
from gridlake.operators.conform import conform
from gridlake.schemas import LANDING_SCHEMAS
from gridlake.streaming.changes import CONTRACT_CHANGE_SCHEMA, file_stream, run_stream
from gridlake.streaming.layers import LayeredTable

_CONTRACT_COLUMNS = ["contract_amount", "contracts", "contracts_act", "amount_act"]
# what a customer's averages and counts are made of; all of them add up over portions
_SUMS = {"billed": "double", "billed_n": "bigint", "kwh": "double", "kwh_n": "bigint", "bills": "bigint", "dated_bills": "bigint",
         "payments": "bigint", "dated_payments": "bigint"}


@dataclass(frozen=True)
class Source:
    """A folder that files of one table arrive in."""

    path: str
    file_glob: str | None = None


def _tables(spark: SparkSession, folder: str) -> tuple[LayeredTable, LayeredTable]:
    return LayeredTable(spark, f"{folder}/customers", [KEY]), LayeredTable(spark, f"{folder}/contracts", ["contract_no"])


def _current_contracts(versions: DataFrame) -> DataFrame:
    return state_as_contract_table(conformed_contract_state(versions.where("op <> 'D'")))


def _added(batch: DataFrame) -> DataFrame:
    """Per customer, what the portion's bills and payments add."""
    bills = conform(batch.where("kind = 'billing'"), "billing").groupBy(F.col("b_business_partner_no").alias(KEY)).agg(
        F.sum("b_billing_amount").alias("billed"), F.count("b_billing_amount").alias("billed_n"), F.sum("b_billing_kwh").alias("kwh"),
        F.count("b_billing_kwh").alias("kwh_n"), F.count("*").alias("bills"), F.count("b_billing_date").alias("dated_bills"))
    payments = conform(batch.where("kind = 'payment'"), "payment").groupBy(F.col("p_business_partner_no").alias(KEY)).agg(
        F.count("*").alias("payments"), F.count("p_payment_date").alias("dated_payments"))
    return bills.join(payments, KEY, "full")


def stream_customer_attributes(spark: SparkSession, partner: DataFrame, contract: DataFrame, switch: DataFrame, changes: Source, billing: Source,
                               payment: Source, folder: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
                               until_done: bool = True, compact_every: int = 10):
    """Starts from ``partner`` and ``switch`` (conformed) and ``contract``
    (landed), then updates the table under ``folder`` with every portion of the
    three sources.  Stopped and started again, it goes on where it was.
    Returns the streaming query."""
    customers, contracts = _tables(spark, folder)
    if not contracts.started():
        load = contract.select(F.lit("I").alias("op"), F.lit(0).cast("bigint").alias("seq"), *CONTRACT_VALUE_COLUMNS)
        contracts.start(latest_of(load, ["contract_no"], CONTRACT_VALUE_COLUMNS, CONTRACT_TIE_ORDER))
    if not customers.started():
        none = {name: conform(spark.createDataFrame([], LANDING_SCHEMAS[name]), name) for name in ("billing", "payment")}
        first = customer_attributes(partner, _current_contracts(contracts.rows(0)), switch, none["billing"], none["payment"])
        customers.start(first.withColumns({name: F.lit(0).cast(kind) for name, kind in _SUMS.items()}))

    def update(batch: DataFrame, batch_id: int) -> None:
        # kept as plain columns, which Spark compresses; it would keep structs as they are
        batch = batch.select("kind", "row.*").persist()
        before = contracts.rows(batch_id)
        arrived = batch.where("kind = 'contract'").select("op", "seq", *CONTRACT_VALUE_COLUMNS)
        known = before.join(arrived.select("contract_no").distinct(), "contract_no", "left_semi")
        winners = latest_of(known.unionByName(arrived), ["contract_no"], CONTRACT_VALUE_COLUMNS, CONTRACT_TIE_ORDER)
        contracts.change(winners, batch_id)
        after = contracts.rows(batch_id + 1)
        touched = known.select(F.col("business_partner_no").alias(KEY)).union(
            after.join(arrived.select("contract_no").distinct(), "contract_no", "left_semi").select("business_partner_no")).distinct()
        own = _current_contracts(after.join(touched.withColumnRenamed(KEY, "business_partner_no"), "business_partner_no", "left_semi"))
        summary = contract_summary(own).select(KEY, F.struct(*_CONTRACT_COLUMNS).alias("now"))
        news = _added(batch).join(touched.withColumn("moved", F.lit(True)).join(summary, KEY, "left"), KEY, "full")
        rows = customers.rows(batch_id).join(news.select(KEY, F.struct("moved", "now", *_SUMS).alias("new")).hint("rebalance"), KEY)
        customers.change(rows.withColumns(
            {c: F.when(F.col("new.moved"), F.col(f"new.now.{c}")).otherwise(F.col(c)) for c in _CONTRACT_COLUMNS}
            | {c: F.col(c) + F.coalesce(F.col(f"new.{c}"), F.lit(0)) for c in _SUMS}).drop("new"), batch_id)
        if (batch_id + 1) % compact_every == 0:
            contracts.compact(batch_id)
            customers.compact(batch_id)
        batch.unpersist()

    schemas = {"contract": (changes, CONTRACT_CHANGE_SCHEMA), "billing": (billing, LANDING_SCHEMAS["billing"]),
               "payment": (payment, LANDING_SCHEMAS["payment"])}
    columns = {part.split()[0]: part for _, schema in schemas.values() for part in schema.split(", ")}
    streams = []
    for kind, (source, schema) in schemas.items():
        rows = file_stream(spark, source.path, schema, fmt, source.file_glob, max_files_per_trigger)
        every = [F.col(c) if c in rows.columns else F.lit(None).cast(part.split()[1]).alias(c) for c, part in columns.items()]
        streams.append(rows.select(F.lit(kind).alias("kind"), F.struct(*every).alias("row")))
    writer = reduce(DataFrame.unionAll, streams).writeStream.foreachBatch(update).option("checkpointLocation", f"{folder}/progress")
    if until_done:
        writer = writer.trigger(availableNow=True)
    return run_stream(writer.start(), until_done)


def read_customer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The attribute table as stored now."""
    per = lambda total, n: F.when(F.col(n) > 0, F.col(total) / F.col(n))
    return _tables(spark, folder)[0].rows().withColumns({
        "avg_billing": per("billed", "billed_n"), "avg_kwh": per("kwh", "kwh_n"),
        "bill_qty": F.when(F.col("bills") > 0, F.col("dated_bills")), "payment_qty": F.when(F.col("payments") > 0, F.col("dated_payments")),
    }).select(*ATTRIBUTE_COLUMNS)
