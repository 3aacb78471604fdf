"""Settlement, contract versions, time to switch and active customers."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from gridlake.operators import active, settlement, survival, versions
from gridlake.operators.running import with_total_before
from gridlake.plans import jobs
from gridlake.schemas import LANDING_SCHEMAS
from gridlake.streaming.alerts import OVERDUE_ALERTS_SQL
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.allocate_payments, settlement.ALLOCATE_PAYMENTS_SQL),
    (jobs.bill_by_contract_version, versions.BILL_BY_CONTRACT_VERSION_SQL),
    (jobs.time_to_switch_by_profile, survival.TIME_TO_SWITCH_SQL),
    (jobs.stream_overdue_alerts, OVERDUE_ALERTS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, request, root_name, job, sql):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(job(spark, root), root, sql)


def test_totals_before_do_not_depend_on_stretches(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 2, None]), rng.choice([None, *(dt.date(2024, 1, d) for d in range(1, 5))]), rng.choice([None, *range(200)]), i) for i in range(600)]
    order = lambda r: (r[1] is None, r[1] or dt.date.min, r[2] is None, r[2] or 0, r[3])
    expected = {r[3]: sum(x[3] for x in rows if x[0] == r[0] and order(x) < order(r)) for r in rows}
    table = spark.createDataFrame(rows, "k bigint, day date, no bigint, i bigint")
    for stretch in (7, 1 << 16):
        found = with_total_before(table, ["k"], ["day"], "no", ["i"], "i", "before", stretch)
        assert {r.i: r.before for r in found.collect()} == expected


def _landed(spark, bills, payments):
    """Bills and payments of made-up customers as (customer, number, date, amount)."""
    return (spark.createDataFrame([(c, 0, n, d, "email", "1", a) for c, n, d, a in bills], LANDING_SCHEMAS["billing"]),
            spark.createDataFrame([(c, 0, 0, n, d, a, "x") for c, n, d, a in payments], LANDING_SCHEMAS["payment"]))


def test_settlement_of_a_busy_customer_in_sections(spark, monkeypatch):
    rng = random.Random(2)
    day = lambda: rng.choice([None, "bad", *(f"2024-0{m}-01" for m in range(1, 10))])
    bills = [(rng.choice([1, 1, 1, 2]), i, day(), str(rng.choice([5, 10.005, 1e6, -3, 0, "n/a", 0.01]))) for i in range(400)]
    payments = [(rng.choice([1, 1, 1, 3]), i, day(), str(rng.choice([5, 9.99, 20000, -1]))) for i in range(300)]
    tables = _landed(spark, bills, payments)
    whole = sorted(map(str, settlement.allocate_payments(*tables).collect()))
    monkeypatch.setattr(settlement, "SECTION", 5)
    cut = settlement.allocate_payments(*tables).collect()
    assert sorted(map(str, cut)) == whole
    readable = lambda a: Decimal(0) if a == "n/a" else Decimal(a).quantize(Decimal("0.01"), "ROUND_HALF_UP")
    for _, no, _, amount in bills:
        if readable(amount) > 0:
            assert sum(r.amount for r in cut if r.billing_no == no) == readable(amount)
    paid = sum(r.amount for r in cut if r.credit_type == "payment")
    assert paid == sum(readable(a) for *_, a in payments if readable(a) > 0) and all(r.amount > 0 for r in cut)


def test_oldest_bills_are_paid_first(spark):
    tables = _landed(spark, [(1, 11, "2024-02-01", "10"), (1, 10, "2024-01-01", "5"), (1, 12, None, "-2"), (2, 20, "2024-01-01", "1")],
                     [(1, 70, "2023-01-01", "8"), (3, 71, None, "4")])
    found = {(r.business_partner_no, r.billing_no, r.credit_type, r.credit_no, float(r.amount)) for r in settlement.allocate_payments(*tables).collect()}
    assert found == {(1, 10, "payment", 70, 5), (1, 11, "payment", 70, 3), (1, 11, "credit_note", 12, 2), (1, 11, None, None, 5),
                     (2, 20, None, None, 1), (3, None, "payment", 71, 4)}


def test_later_changes_leave_earlier_bills(spark, odd):
    from gridlake.sources.tables import read_conformed, read_landing, read_table

    changes = read_table(spark, odd, "contract_changes")
    bills = lambda known: versions.bill_by_contract_version(
        read_conformed(spark, odd, "consumption_monthly"), read_landing(spark, odd, "contract"), known, read_conformed(spark, odd, "business_partner"),
        read_table(spark, odd, "customer_profiles")).where("billing_date < '2023-07-01'")
    assert bills(changes).exceptAll(bills(changes.where("commit_ts < '2023-07-01'"))).count() == 0


def test_survival_counts_open_contracts(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    spans = {1: (0, 9999), 2: (0, 10), 3: (0, 9999), 4: (0, 9999), 5: (0, 5)}
    switches = {1: 10, 3: 20, 4: 20, 5: 8}
    contract = spark.createDataFrame([(1, n, day(a), day(b)) for n, (a, b) in spans.items()],
                                     "c_business_partner_no bigint, c_contract_no bigint, c_contract_start_date date, c_contract_end_date date")
    switch = spark.createDataFrame([(n, day(d)) for n, d in switches.items()], "s_contract_no bigint, s_switch_date date")
    partner = spark.createDataFrame([(1, " Family ")], "business_partner_no bigint, business_partner_type string")
    found = survival.time_to_switch(contract, partner, switch, spark.createDataFrame([("family",)], "profile_name string"), day(30)).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.switched, round(r.survival, 9)) for r in found] == [(10, 4, 1, 0.75), (20, 2, 2, 0.0)]


def test_active_customers_of_any_range(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(3000), dt.date(2024, 1, 1) + dt.timedelta(rng.choice([*range(20), *range(40, 60)]))) for _ in range(20000)]
    sketches = active.daily_sketches(spark.createDataFrame([*rows, (1, None)], "business_partner_no bigint, activity_date date"))
    found = active.active_customers(sketches, "2023-12-31", "2024-03-10", [1, 3, 7, 19]).collect()
    assert len(found) == 71 * 4
    for r in found:
        exact = len({c for c, d in rows if r.day - dt.timedelta(r.days) < d <= r.day})
        assert abs(r.customers - exact) <= max(1, 0.05 * exact)
