"""Switch risk, unusual readings, duplicate customers and communities on rows
invented for the tests, and the laws that hold on the given tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridlake.operators import churn, communities, linkage, readings
from gridlake.operators.graph import customer_edges
from gridlake.plans import jobs
from gridlake.sources.tables import read_conformed, read_conformed_tables

CUTOFF = "2024-01-01"


def _area(risk: dict, switched: set) -> float:
    """Area under the ROC curve, ties counting half."""
    hits, rest = [risk[i] for i in risk if i in switched], [risk[i] for i in risk if i not in switched]
    return sum((a > b) + (a == b) / 2 for a in hits for b in rest) / (len(hits) * len(rest))


def test_risk_ranks_switching_contracts_like_the_type_shares_or_better(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    risk = {r.contract_no: r.risk for r in jobs.switch_risk_scores(spark, root).collect()}
    t = read_conformed_tables(spark, root, ["contract", "supplier_switch", "business_partner"])
    switches = {(r[0], r[1]) for r in t["supplier_switch"].select("s_contract_no", "s_switch_date").collect() if r[1]}
    early = {n for n, d in switches if str(d) < CUTOFF}
    partner = dict(t["business_partner"].selectExpr("business_partner_no", "lower(trim(business_partner_type))").collect())
    kind = {r[0]: partner.get(r[1]) for r in t["contract"].where(F.col("c_contract_start_date") < CUTOFF).select("c_contract_no", "c_business_partner_no").collect()}
    started, left = Counter(kind.values()), Counter(kind[n] for n in kind if n in early)
    later = {n for n, d in switches if d.year == 2024}
    assert all(0 <= r <= 1 for r in risk.values()) and not risk.keys() & early
    assert _area(risk, later) >= _area({n: left[kind[n]] / started[kind[n]] for n in risk}, later) - 0.01


def test_nothing_after_the_cutoff_changes_a_risk(spark, sf001):
    t = read_conformed_tables(spark, sf001, ["contract", "business_partner", "supplier_switch", "consumption_monthly"])
    risk = lambda t: {r.contract_no: r.risk for r in churn.switch_risk(
        t["contract"], t["business_partner"], t["supplier_switch"], t["consumption_monthly"], CUTOFF).collect()}
    late = lambda c: F.col(c) >= CUTOFF
    changed = t | {
        "contract": t["contract"].withColumn("c_contract_end_date", F.when(late("c_contract_end_date"), F.lit("2024-02-02").cast("date"))
                                             .otherwise(F.col("c_contract_end_date"))).where(~F.coalesce(late("c_contract_start_date"), F.lit(False))),
        "supplier_switch": t["supplier_switch"].where(~late("s_switch_date")),
        "consumption_monthly": t["consumption_monthly"].withColumn("co_kwh_month", F.when(late("co_consumption_date"), 9e9).otherwise(F.col("co_kwh_month")))}
    before, after = risk(t), risk(changed)
    assert before.keys() == after.keys() and all(after[n] == pytest.approx(before[n], rel=1e-6) for n in before)


def test_risk_without_any_switch(spark, sf0001):
    t = read_conformed_tables(spark, sf0001, ["contract", "business_partner", "supplier_switch", "consumption_monthly"])
    found = churn.switch_risk(t["contract"], t["business_partner"], t["supplier_switch"].limit(0), t["consumption_monthly"], CUTOFF)
    assert {0 < r.risk < 0.5 for r in found.collect()} == {True}


def test_jumps_are_unusual_and_seasons_are_not(spark):
    rng = random.Random(3)
    months = [dt.date(2020 + m // 12, m % 12 + 1, 5) for m in range(36)]
    use = lambda no, d: 100.0 * 3**(no % 4) * (1 + 0.4 * math.cos(d.month / 12 * 2 * math.pi)) * rng.uniform(0.95, 1.05)
    rows = [(no, d, use(no, d) * (1.5 if (no * 36 + i) % 90 == 7 else 1), (no * 36 + i) % 90 == 7) for no in range(60) for i, d in enumerate(months)]
    table = spark.createDataFrame(rows, "contract_no bigint, date date, kwh double, jump boolean")
    for r in readings.unusual_readings(table).collect():
        assert r.unusual == r.jump and r.expected_kwh == pytest.approx(r.kwh / (1.5 if r.jump else 1), rel=0.1)
    assert readings.unusual_readings(table.limit(0)).count() == 0


def test_forecast_beats_last_years_readings(spark, sf001):
    table = [r for r in read_conformed(spark, sf001, "consumption_monthly").distinct().select("co_contract_no", "co_consumption_date", "co_kwh_month").collect()
             if r[1] and r[2] is not None]
    found = {(r.contract_no, r.month.month): r.kwh for r in jobs.forecast_consumption(spark, sf001).collect()}
    year = lambda y: [(n, d.month, kwh) for n, d, kwh in table if d.year == y]
    last, same = {}, {}
    for n, month, kwh in year(2023):
        last.setdefault(n, []).append(kwh)
        same.setdefault((n, month), []).append(kwh)
    mean = lambda values: sum(values) / len(values)
    later = [(n, m, kwh) for n, m, kwh in year(2024) if (n, m) in found]
    error = sum(abs(found[n, m] - kwh) for n, m, kwh in later)
    assert len(later) > 1000 and error <= 0.8 * sum(abs(mean(same.get((n, m), last[n])) - kwh) for n, m, kwh in later)
    assert len(found) == 12 * len({n for n, _ in found}) and {n for n, _ in found} <= last.keys()


def test_forecast_of_odd_contracts(spark):
    day = lambda text: dt.date.fromisoformat(text)
    rows = [(1, day("2023-05-01"), 0.0), (2, day("2022-05-01"), 5.0), (3, day("2023-12-31"), 7.0), (3, day("2024-01-01"), 9e9), (4, day("2023-06-01"), 3.0)]
    table = spark.createDataFrame(rows, "contract_no bigint, date date, kwh double")
    contract = spark.createDataFrame([(4, day("2023-12-31")), (3, None)], "c_contract_no bigint, c_contract_end_date date")
    found = readings.forecast_readings(table, contract, CUTOFF).collect()
    assert Counter(r.contract_no for r in found) == {1: 12, 3: 12}
    assert all(r.kwh == (0 if r.contract_no == 1 else pytest.approx(7, rel=0.01)) for r in found)


def _people(spark):
    """Invented customers; every fifth landed twice with other spelling and less data."""
    rng = random.Random(9)
    name = lambda: "".join(rng.choices("abdeiklmnorstu", k=7)).capitalize()
    lasts, rows = [name() for _ in range(40)], []
    for no in range(1, 501):
        row = [no, name(), rng.choice(lasts), str(rng.randrange(10**9)), dt.date(1950, 1, 1) + dt.timedelta(rng.randrange(18000)), f"{name()} 5", f"{no}@x.test"]
        rows.append(tuple(row))
        if no % 5 == 0:
            row[0], row[1], row[6] = no + 10000, row[1][:3] + row[1][4:], None
            for i in {3, 4, 5} - {3 + no // 5 % 3}:
                row[i] = None
            row[3] = row[3] and f"({row[3][:3]}) {row[3][3:]}"
            rows.append(tuple(row))
    rows += [(2000 + i, name(), rng.choice(lasts), "000", None, None, f"s{i}@x.test") for i in range(150)]  # a telephone number that says nothing
    columns = ["no bigint", "name string", "lastname string", "telephone string", "birthdate date", "address string", "email string"]
    return spark.createDataFrame(rows, ", ".join(f"business_partner_{c}" for c in columns))


def test_duplicates_are_linked(spark):
    people = _people(spark)
    found = {(r.a, r.b): r.probability for r in linkage.link_duplicates(people).collect()}
    planted = {(no, no + 10000) for no in range(5, 501, 5)}
    assert len(planted & found.keys()) >= 0.95 * len(planted) and len(found.keys() - planted) <= 0.05 * len(found)
    again = {(r.a, r.b): r.probability for r in linkage.link_duplicates(people.unionAll(people.limit(50)).repartition(7)).collect()}
    assert again == pytest.approx(found)
    assert linkage.link_duplicates(people.limit(0)).count() == 0


def _modularity(edges, groups) -> tuple[float, float]:
    """Modularity, and the most that joining two communities would add."""
    m, degree, between = len(edges), Counter(), Counter()
    for a, b in edges:
        degree[groups[a]] += 1
        degree[groups[b]] += 1
        between[tuple(sorted((groups[a], groups[b])))] += 1
    whole = sum(between[c, c] / m - (degree[c] / 2 / m) ** 2 for c in degree)
    return whole, max((n / m - degree[a] * degree[b] / (2 * m * m) for (a, b), n in between.items() if a != b), default=0)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_no_two_communities_should_be_joined(spark, request, root_name):
    partner = read_conformed(spark, request.getfixturevalue(root_name), "business_partner")
    edges = [tuple(r) for r in customer_edges(partner, jobs.AS_OF).collect()]
    found = communities.customer_communities(partner.unionAll(partner.limit(40)), jobs.AS_OF).collect()
    groups = {r.vertex: r.community for r in found}
    assert len(found) == len(groups) and groups.keys() == {v for e in edges for v in e}
    start = {r.vertex: r.community for r in communities._start(partner, jobs.AS_OF).collect()}
    modularity, gain = _modularity(edges, groups)
    assert modularity >= _modularity(edges, start)[0] - 1e-12 and gain <= 1e-12


def test_communities_of_many_places(spark):
    """Places that share an age group join it one after another, not all at once."""
    rng = random.Random(4)
    rows = [(i, dt.date(2024 - rng.choice([20, 35, 50, 70]), 1, 1) if i % 9 else None, f"Street 1, 12345 P{int(rng.paretovariate(0.7)) % 300}") for i in range(3000)]
    partner = spark.createDataFrame(rows, "business_partner_no bigint, business_partner_birthdate date, business_partner_address string")
    edges = [tuple(r) for r in customer_edges(partner, jobs.AS_OF).collect()]
    groups = {r.vertex: r.community for r in communities.customer_communities(partner, jobs.AS_OF).collect()}
    assert _modularity(edges, groups)[1] <= 1e-12 and len(set(groups.values())) > 4
    assert communities.customer_communities(partner.limit(0), jobs.AS_OF).count() == 0
