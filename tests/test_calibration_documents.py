"""Profile calibration, churn, billing leakage, customer documents and the labelled grid."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlake.operators import billing, calibration, documents
from gridlake.operators.segments import scatter_grid
from gridlake.plans import jobs
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.billing_leakage, billing.BILLING_LEAKAGE_SQL),
    (jobs.calibrate_profiles, calibration.CALIBRATE_PROFILES_SQL),
    (jobs.switch_churn_by_profile, calibration.SWITCH_CHURN_BY_PROFILE_SQL),
    (jobs.customer_documents, documents.CUSTOMER_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, request, root_name, job, sql):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(job(spark, root), root, sql)


def test_grid_per_label_adds_up(spark):
    points = spark.range(1000).select((F.col("id") % 97).cast("double").alias("x"), F.sqrt("id").alias("y"),
                                      (F.col("id") % 3).cast("int").alias("segment"))
    plain = {(r.x_bin, r.y_bin): r.points for r in scatter_grid(points, "x", "y").collect()}
    per_label: dict = {}
    for r in scatter_grid(points, "x", "y", label="segment").collect():
        per_label[r.x_bin, r.y_bin] = per_label.get((r.x_bin, r.y_bin), 0) + r.points
    assert per_label == plain
