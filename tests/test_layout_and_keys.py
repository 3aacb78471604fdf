"""File layout, reruns, single scans and key uniqueness on small rows."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F
from gridlake.operators import graph
from gridlake.operators.billing import rate_bills
from gridlake.plans import jobs
from gridlake.sources import files
from gridlake.sources.tables import read_conformed


def test_landing_files_are_bounded(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "LANDING_ROWS_PER_FILE", 40)
    files.write_landing_csv(spark.range(0, 100, 1, 1), f"{scratch}/t")
    assert len(glob.glob(f"{scratch}/t/part-*")) == 3
    assert files.scan_csv(spark, f"{scratch}/t", "id bigint").count() == 100


def test_graph_reads_partners_once(spark, sf0001):
    partner = read_conformed(spark, sf0001, "business_partner")
    for df in (graph.customer_vertices(partner, "2025-01-01"), graph.customer_edges(partner, "2025-01-01")):
        assert df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


@pytest.fixture()
def shuffled_joins(spark):
    """Joins shuffle even small tables, and partitions count as skewed early."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_activity_graph_reads_the_timeline_once(spark):
    timeline = spark.range(40).select((F.col("id") % 3).alias("business_partner_no"), F.lit(dt.date(2024, 1, 1)).alias("activity_date"),
                                      F.when(F.col("id") % 2 == 0, "Billing").otherwise("Switch").alias("activity_type"))
    steps = graph.activity_graph(timeline)
    assert steps._jdf.queryExecution().sparkPlan().toString().count("Range (") == 1
    assert {(r.a, r.b): r.weight for r in steps.collect()} == {("Billing", "Billing"): 17, ("Billing", "Switch"): 3, ("Switch", "Switch"): 17}


def test_allocation_parses_landed_tables_once(spark, sf0001):
    read = jobs.allocate_payments(spark, sf0001).inputFiles()
    assert read and not any(name.endswith(("/billing.parquet", "/payment.parquet")) for name in read)


def test_streamed_portions_are_kept_as_plain_columns(spark, sf0001, monkeypatch):
    frame, kept = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self.dtypes) or persist(self, *level))
    jobs.stream_customer_attributes(spark, sf0001)
    assert kept and not any(kind.startswith("struct") for columns in kept for _, kind in columns)
