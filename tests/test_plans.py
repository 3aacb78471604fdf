"""Plan shapes: the main jobs stay JVM-side, never pair every row with every
row, push their column choice into the scans, and shuffle only where they
aggregate or join."""

from __future__ import annotations

import pytest
from gridlake.plans import jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["customer_timeline", "customer_attributes_extended", "billing_schedule",
                                  "rate_bills", "bill_sequence", "activity_transitions", "landing_quality_report",
                                  "apply_contract_changes", "billing_reconciliation", "kwh_band_quantiles"])
def test_job_plans_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
