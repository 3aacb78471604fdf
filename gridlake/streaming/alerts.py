"""Alerts for bills that stay unpaid, while bills and payments stream in.

The clock is the latest bill or payment date received so far.  A bill alerts
once the clock is ``days`` past its date and no payment was made in time.  A
portion looks only at the bills that it names and at those that fall due between
the former clock and the new one.  Portions may come in any order: a timely
payment that arrives late withdraws the alert.  A notice is written when a bill
alerts for the first time, never a second one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.sql_text import conformed_sql
from gridlake.operators.conform import conform
from gridlake.schemas import LANDING_SCHEMAS
from gridlake.streaming.attributes import Source
from gridlake.streaming.changes import file_stream, run_stream
from gridlake.streaming.layers import LayeredTable, complete_layers, layer_folder

OVERDUE_DAYS = 90

_BILL = "billing_no bigint, business_partner_no bigint, billed_on date, settled_date date, undated boolean"
_ALERT = "billing_no bigint, business_partner_no bigint, alert_date date, settled_date date, open boolean"
_MERGED = {"business_partner_no": F.min, "billed_on": F.min, "settled_date": F.min, "undated": F.max}


def _tables(spark: SparkSession, folder: str) -> dict[str, LayeredTable]:
    return {name: LayeredTable(spark, f"{folder}/{name}", [key]) for name, key in
            (("bills", "billing_no"), ("alerts", "billing_no"), ("clock", "name"))}


def stream_overdue_alerts(spark: SparkSession, billing: Source, payment: Source, folder: str, latest: str, days: int = OVERDUE_DAYS,
                          fmt: str = "parquet", max_files_per_trigger: int | None = None, until_done: bool = True, compact_every: int = 10):
    """Updates the alerts under ``folder`` with every portion of the landed
    ``billing`` and ``payment`` files.  Dates after ``latest`` do not move the
    clock.  Stopped and started again, it goes on where it was.  Returns the
    streaming query."""
    tables = _tables(spark, folder)
    for name, schema in (("bills", _BILL), ("alerts", _ALERT), ("clock", "name string, day date")):
        if not tables[name].started():
            tables[name].start(spark.createDataFrame([], schema))

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        former = (tables["clock"].rows(batch_id).first() or [None, None])[1]
        news = batch.agg(F.max(F.when(F.col("day") <= F.lit(latest).cast("date"), F.col("day")))).first()[0]
        now = max((d for d in (former, news) if d), default=None)
        tables["clock"].change(spark.createDataFrame([("clock", now)], "name string, day date"), batch_id)

        is_bill = F.col("kind") == "billing"
        arrived = batch.select("billing_no", F.when(is_bill, F.col("business_partner_no")).alias("business_partner_no"),
                               F.when(is_bill, F.col("day")).alias("billed_on"), F.when(~is_bill, F.col("day")).alias("settled_date"),
                               (~is_bill & F.col("day").isNull()).alias("undated"))
        named = arrived.select("billing_no").distinct()
        known = tables["bills"].rows(batch_id).join(named, "billing_no", "left_semi")
        tables["bills"].change(known.unionByName(arrived).groupBy("billing_no").agg(*(f(c).alias(c) for c, f in _MERGED.items())), batch_id)

        alert_date = F.date_add("billed_on", days)
        fell_due = alert_date <= F.lit(now).cast("date")
        if former:
            fell_due &= alert_date > F.lit(former).cast("date")
        looked_at = tables["bills"].rows(batch_id + 1).join(named.withColumn("named", F.lit(True)), "billing_no", "left") \
            .where(F.col("named") | fell_due)
        timely = F.col("undated") | F.coalesce(F.col("settled_date") < alert_date, F.lit(False))
        alerted = tables["alerts"].rows(batch_id).select("billing_no", F.lit(True).alias("alerted"))
        rows = looked_at.select("billing_no", "business_partner_no", alert_date.alias("alert_date"), "settled_date",
                                F.coalesce((alert_date <= F.lit(now).cast("date")) & ~timely, F.lit(False)).alias("open")) \
            .join(alerted, "billing_no", "left").where("open or alerted").persist()
        rows.where("alerted is null").select("billing_no", "business_partner_no", "alert_date") \
            .write.mode("overwrite").parquet(layer_folder(f"{folder}/notices", "batch", batch_id))
        tables["alerts"].change(rows.drop("alerted"), batch_id)
        if (batch_id + 1) % compact_every == 0:
            for table in tables.values():
                table.compact(batch_id)
        rows.unpersist()
        batch.unpersist()

    streams = []
    for kind, source, prefix in (("billing", billing, "b"), ("payment", payment, "p")):
        rows = conform(file_stream(spark, source.path, LANDING_SCHEMAS[kind], fmt, source.file_glob, max_files_per_trigger), kind)
        streams.append(rows.select(F.lit(kind).alias("kind"), F.col(f"{prefix}_billing_no").alias("billing_no"),
                                   F.col(f"{prefix}_business_partner_no").alias("business_partner_no"), F.col(f"{prefix}_{kind}_date").alias("day")))
    writer = reduce(DataFrame.unionAll, streams).writeStream.foreachBatch(update).option("checkpointLocation", f"{folder}/progress")
    if until_done:
        writer = writer.trigger(availableNow=True)
    return run_stream(writer.start(), until_done)


def read_overdue_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that stand now, one row per bill."""
    return _tables(spark, folder)["alerts"].rows().where("open").drop("open")


def read_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every notice given so far."""
    batches = complete_layers(spark, f"{folder}/notices", "batch")
    return spark.read.schema("billing_no bigint, business_partner_no bigint, alert_date date").parquet(
        *(layer_folder(f"{folder}/notices", "batch", n) for n in batches))


# The alerts that stand once every bill and payment has arrived, as DuckDB SQL over the landed tables.
OVERDUE_ALERTS_SQL = f"""
WITH b AS (SELECT b_billing_no, min(b_business_partner_no) AS business_partner_no, min(b_billing_date) AS billed_on
           FROM ({conformed_sql("billing")}) GROUP BY 1),
p AS (SELECT p_billing_no, min(p_payment_date) AS settled_date, bool_or(p_payment_date IS NULL) AS undated
      FROM ({conformed_sql("payment")}) GROUP BY 1),
clock AS (SELECT max(d) AS now FROM (SELECT b_billing_date AS d FROM ({conformed_sql("billing")})
                                     UNION ALL SELECT p_payment_date FROM ({conformed_sql("payment")})) WHERE d <= DATE '2025-01-01')
SELECT b_billing_no AS billing_no, business_partner_no, CAST(billed_on + {OVERDUE_DAYS} AS DATE) AS alert_date, settled_date
FROM b LEFT JOIN p ON p_billing_no = b_billing_no, clock
WHERE billed_on + {OVERDUE_DAYS} <= now AND NOT coalesce(undated, false)
      AND NOT coalesce(settled_date < billed_on + {OVERDUE_DAYS}, false)"""
