"""Generated tables: their stated laws, repeatability and consistency."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from gridlake.operators.billing import billing_schedule
from gridlake.plans import jobs
from gridlake.sources.tables import read_table

AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def profiles(spark, sf001):
    return read_table(spark, sf001, "customer_profiles")


def test_switch_and_payment_laws(spark, sf001):
    switches = jobs.derive_switches(spark, sf001).collect()
    assert len({s.contract_no for s in switches}) == len(switches)
    payments = jobs.derive_payments(spark, sf001)
    assert payments.select("p_payment_no").distinct().count() == payments.count()
