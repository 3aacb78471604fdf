"""Tables maintained by streams must equal what the batch operators make of
everything received so far, after every portion, in any interleaving."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlake.operators import attributes as attr
from gridlake.operators import changes as chg
from gridlake.operators.conform import conform
from gridlake.schemas import LANDING_SCHEMAS
from gridlake.sources.tables import read_landing, read_table
from gridlake.streaming import alerts, attributes
from gridlake.streaming.attributes import Source
from tests.oracle import assert_same_rows, rows_of_spark

# which portion of each table arrives together: changes, bills, payments
INTERLEAVINGS = {
    "side by side": [(0, 0, 0), (1, 1, 1), (2, 2, 2)],
    "payments first": [(None, None, 0), (None, None, 1), (2, 1, 2), (0, 0, None), (1, 2, None)],
    "changes last and backwards": [(None, 0, None), (None, 1, 0), (2, None, 1), (1, 2, None), (0, None, 2)],
}


def _portion(df, i):
    return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == i)


@pytest.mark.parametrize("order", INTERLEAVINGS.values(), ids=INTERLEAVINGS)
def test_streamed_attributes_equal_batch_after_every_portion(spark, odd, scratch, order):
    landed = {n: read_landing(spark, odd, n) for n in ("business_partner", "contract", "supplier_switch", "billing", "payment")}
    changes = read_table(spark, odd, "contract_changes")
    partner, switch = conform(landed["business_partner"], "business_partner"), conform(landed["supplier_switch"], "supplier_switch")
    tables = {"changes": changes, "billing": landed["billing"], "payment": landed["payment"]}
    received = {n: df.limit(0) for n, df in tables.items()}
    for name, df in received.items():
        df.write.parquet(f"{scratch}/{name}/none")
    for step, portions in enumerate(order):
        for (name, df), i in zip(tables.items(), portions, strict=True):
            if i is not None:
                _portion(df, i).coalesce(1).write.parquet(f"{scratch}/{name}/p{step}")
                received[name] = received[name].unionByName(_portion(df, i))
        attributes.stream_customer_attributes(spark, partner, landed["contract"], switch, *(Source(f"{scratch}/{n}/*") for n in tables),
                                              f"{scratch}/table", compact_every=2)
        state = chg.state_as_contract_table(chg.apply_contract_changes(landed["contract"], received["changes"]))
        expected = attr.customer_attributes(partner, state, switch, conform(received["billing"], "billing"), conform(received["payment"], "payment"))
        assert_same_rows(rows_of_spark(attributes.read_customer_attributes(spark, f"{scratch}/table")), rows_of_spark(expected))


def test_contract_moves_and_disappears(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    partner = conform(spark.createDataFrame([("x", n, "n", "l", None, "e", None, None, None) for n in (1, 2)], LANDING_SCHEMAS["business_partner"]),
                      "business_partner")
    contract = spark.createDataFrame([(1, 10, "e", "2020-01-01", "9999-01-01", 1)], LANDING_SCHEMAS["contract"])
    switch = conform(spark.createDataFrame([], LANDING_SCHEMAS["supplier_switch"]), "supplier_switch")
    for name in ("billing", "payment"):
        spark.createDataFrame([], LANDING_SCHEMAS[name]).write.parquet(f"{scratch}/{name}/p0")
    seen = []
    for i, (op, customer) in enumerate([("U", 2), ("D", 2)]):
        spark.createDataFrame([(op, i + 1, day, customer, 10, "e", "2020-01-01", "9999-01-01", 1)], attributes.CONTRACT_CHANGE_SCHEMA) \
            .write.parquet(f"{scratch}/changes/p{i}")
        attributes.stream_customer_attributes(spark, partner, contract, switch, *(Source(f"{scratch}/{n}/*") for n in ("changes", "billing", "payment")),
                                              f"{scratch}/table")
        rows = attributes.read_customer_attributes(spark, f"{scratch}/table").collect()
        seen.append({r.business_partner_no: r.contracts for r in rows})
    assert seen == [{1: None, 2: [10]}, {1: None, 2: None}]


def _alerts(bills, payments, latest="2025-01-01"):
    """Alerts by bill from (bill, customer, date) and (bill, date) rows received so far."""
    dates = [d for *_, d in (*bills, *payments) if d and d <= latest]
    clock, found = max(dates, default=""), {}
    for no in {b for b, _, _ in bills}:
        billed = min((d for b, _, d in bills if b == no and d), default=None)
        paid = [d for b, d in payments if b == no]
        if billed:
            due = str(dt.date.fromisoformat(billed) + dt.timedelta(90))
            if due <= clock and not any(d is None or d < due for d in paid):
                found[no] = (min(c for b, c, _ in bills if b == no), due, min(paid, default=None))
    return found


def test_alerts_follow_everything_received(spark, scratch):
    bills = [[(1, 5, "2024-01-01"), (2, 5, "2024-01-10"), (3, 6, None), (4, 7, "2024-02-01")],
             [(5, 5, "2024-05-01"), (1, 4, "2024-01-03"), (1, 4, "2024-01-03")], [(6, 5, "2023-01-01"), (7, 1, "2030-01-01")], [(8, 5, "2024-12-30")]]
    payments = [[(2, "2024-01-20")], [(4, "2024-05-20")], [(1, "2024-02-01"), (6, None)], [(9, "2024-01-01"), (5, "2024-12-01")]]
    first = set()
    for i, (b, p) in enumerate(zip(bills, payments, strict=True)):
        spark.createDataFrame([(c, 0, no, day, "email", "1", "1") for no, c, day in b], LANDING_SCHEMAS["billing"]).write.parquet(f"{scratch}/billing/p{i}")
        spark.createDataFrame([(0, 0, no, 0, day, "1", "x") for no, day in p], LANDING_SCHEMAS["payment"]).write.parquet(f"{scratch}/payment/p{i}")
        for _ in range(2):
            alerts.stream_overdue_alerts(spark, Source(f"{scratch}/billing/*"), Source(f"{scratch}/payment/*"), f"{scratch}/alerts", "2025-01-01",
                                         compact_every=2)
        expected = _alerts(sum(bills[: i + 1], []), sum(payments[: i + 1], []))
        first |= expected.keys()
        found = alerts.read_overdue_alerts(spark, f"{scratch}/alerts").collect()
        assert {r.billing_no: (r.business_partner_no, str(r.alert_date), str(r.settled_date) if r.settled_date else None) for r in found} == expected
        assert len(found) == len(expected)
        assert sorted(r.billing_no for r in alerts.read_notices(spark, f"{scratch}/alerts").collect()) == sorted(first)
    assert 1 in first and 1 not in expected
