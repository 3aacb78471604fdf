"""Billing rules, quality checks and exploration against DuckDB statements,
plus small exact cases of the billing calendar."""

from __future__ import annotations

import datetime as dt

import pytest

from gridlake.operators import billing as bil
from gridlake.operators import explore as exp
from gridlake.operators.attributes import ATTRIBUTES_AFTER_CHANGES_SQL
from gridlake.plans import jobs


def _schedule(spark, start, end, as_of):
    df = spark.createDataFrame(
        [(1, 1, dt.date.fromisoformat(start), dt.date.fromisoformat(end))],
        "c_business_partner_no bigint, c_contract_no bigint, c_contract_start_date date, c_contract_end_date date",
    )
    return [str(r.billing_date) for r in bil.billing_schedule(df, as_of).orderBy("billing_seq").collect()]


def test_schedule_end_excluded(spark):
    assert _schedule(spark, "2018-02-05", "2018-04-05", "2019-06-01") == ["2018-02-05", "2018-03-05"]


def test_schedule_day_shortening(spark):
    assert _schedule(spark, "2019-10-31", "9999-01-01", "2020-04-01") == [
        "2019-10-31", "2019-11-30", "2019-12-30", "2020-01-30", "2020-02-28", "2020-03-28"]
    assert _schedule(spark, "2019-07-31", "9999-01-01", "2019-10-01") == ["2019-07-31", "2019-08-30", "2019-09-30"]
    assert _schedule(spark, "2019-07-31", "9999-01-01", "2019-07-31") == []


def test_payable_boundary(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, dt.date(2024, 10, 3), "paper", 1.0, 1.0), (1, 1, 2, dt.date(2024, 10, 4), "paper", 1.0, 1.0)],
        ",".join(f"{c} {t}" for c, t in zip(bil.BILL_COLUMNS, ["bigint"] * 3 + ["date", "string", "double", "double"])),
    )
    kept = bil.payable_bills(df, "2025-01-01", 90).collect()
    assert [(r.b_billing_no, r.age_days) for r in kept] == [(1, 90)]


def test_sequence_spreads_a_busy_customer(spark, sf001):
    plan = jobs.bill_sequence(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_kwh_quantiles_are_within_rank_tolerance(spark, request, root_name):
    import math

    from gridlake.functions.sql_text import conformed_sql
    from tests.oracle import duck

    root = request.getfixturevalue(root_name)
    con = duck(root)
    con.execute(f"""CREATE TABLE typed AS
        SELECT b_billing_kwh AS kwh, t.ty FROM ({conformed_sql("billing")}) b
        JOIN (SELECT business_partner_no, min(lower(trim(business_partner_type))) AS ty
              FROM business_partner GROUP BY 1) t ON t.business_partner_no = b.b_business_partner_no
        WHERE b_billing_kwh IS NOT NULL""")
    rows = jobs.kwh_band_quantiles(spark, root).collect()
    assert len(rows) == 5 * con.execute("SELECT count(DISTINCT ty) FROM typed").fetchone()[0]
    for r in rows:
        n, below, upto = con.execute("SELECT count(*), count(*) FILTER (WHERE kwh < ?), "
                                     "count(*) FILTER (WHERE kwh <= ?) FROM typed WHERE ty = ?",
                                     [r.kwh, r.kwh, r.customer_type]).fetchone()
        assert r.bills == n
        target = math.ceil(r.percentile * n)
        assert below + 1 - 0.01 * n <= target <= upto + 0.01 * n
