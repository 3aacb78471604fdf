"""Attribute table, activity log and conform steps against DuckDB statements of their results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from gridlake.operators import attributes as attr
from gridlake.operators.conform import CONFORMED_SQL, conform
from gridlake.plans import jobs
from gridlake.sources.tables import read_conformed_tables
from tests.oracle import assert_matches_sql

ROOTS = ["sf001", "odd"]


@pytest.mark.parametrize("root_name", ROOTS)
def test_customer_attributes_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(jobs.customer_attributes(spark, root), root, attr.CUSTOMER_ATTRIBUTES_SQL)


@pytest.mark.parametrize("root_name", ROOTS)
def test_extended_attributes_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(jobs.yearly_averages(spark, root), root, attr.YEARLY_AVERAGES_SQL)
    assert_matches_sql(jobs.monthly_averages(spark, root), root, attr.MONTHLY_AVERAGES_SQL)
    assert_matches_sql(jobs.customer_debt(spark, root), root, attr.CUSTOMER_DEBT_SQL)
    assert_matches_sql(jobs.customer_attributes_extended(spark, root), root, attr.CUSTOMER_ATTRIBUTES_EXTENDED_SQL)


@pytest.mark.parametrize("table", list(CONFORMED_SQL))
def test_conform_matches_sql(spark, odd, table):
    from gridlake.sources.tables import read_landing

    assert_matches_sql(conform(read_landing(spark, odd, table), table), odd, CONFORMED_SQL[table])


def _small_tables(spark):
    """The invented rows of a three-customer example."""
    d = dt.date.fromisoformat
    partner = spark.createDataFrame(
        [(1, "A", d("2018-01-10")), (2, "B", d("2017-03-05")), (3, "C", d("2019-02-01"))],
        "business_partner_no bigint, business_partner_name string, relation_start_date date",
    )
    for c in ["business_partner_lastname", "business_partner_telephone", "business_partner_email"]:
        partner = partner.withColumn(c, F.lit(None).cast("string"))
    partner = partner.withColumn("business_partner_birthdate", F.lit(None).cast("date"))
    contract = spark.createDataFrame(
        [(1, 101, d("2018-01-31"), d("9999-01-01")), (1, 102, d("2018-02-05"), d("2018-04-05")),
         (2, 201, d("2017-03-20"), d("2018-03-20"))],
        "c_business_partner_no bigint, c_contract_no bigint, c_contract_start_date date, c_contract_end_date date",
    )
    billing = spark.createDataFrame(
        [(1, 101, 1001, d("2018-01-31"), 100.0, 12.0), (1, 101, 1002, d("2018-02-28"), 200.0, 24.0),
         (1, 102, 1003, d("2018-02-05"), 300.0, 36.0), (1, 101, 1004, d("2019-01-28"), 600.0, 72.0)],
        "b_business_partner_no bigint, b_contract_no bigint, b_billing_no bigint, b_billing_date date, "
        "b_billing_kwh double, b_billing_amount double",
    )
    payment = spark.createDataFrame(
        [(1, 101, 1001, 5001, d("2018-02-10"), 12.0), (1, 102, 1003, 5002, d("2018-02-05"), 36.0)],
        "p_business_partner_no bigint, p_contract_no bigint, p_billing_no bigint, p_payment_no bigint, "
        "p_payment_date date, p_payment_amount double",
    )
    switch = spark.createDataFrame(
        [(1, 101, d("2018-02-28"), "Moved Out"), (2, 201, d("2017-03-20"), "Other")],
        "s_business_partner_no bigint, s_contract_no bigint, s_switch_date date, s_switch_reason string",
    )
    return partner, contract, switch, billing, payment


def test_small_attribute_case(spark):
    partner, contract, switch, billing, payment = _small_tables(spark)
    rows = {r["business_partner_no"]: r for r in
            attr.customer_attributes(partner, contract, switch, billing, payment).collect()}
    one, two, three = rows[1], rows[2], rows[3]
    assert (one.contract_amount, one.contracts, one.contracts_act, one.amount_act) == (2, [101, 102], [101], 1)
    assert (one.switch_amount, one.switch_dates) == (1, [dt.date(2018, 2, 28)])
    assert (one.avg_billing, one.avg_kwh, one.bill_qty, one.payment_qty) == (36.0, 300.0, 4, 2)
    assert (two.contract_amount, two.contracts_act, two.amount_act, two.switch_amount) == (1, None, None, 1)
    assert (two.avg_billing, two.bill_qty, two.payment_qty) == (None, None, None)
    assert all(three[c] is None for c in attr.SUMMARY_COLUMNS)


def test_small_extended_case(spark):
    partner, contract, switch, billing, payment = _small_tables(spark)
    yearly = {r[0]: r for r in attr.yearly_averages(billing).collect()}
    monthly = {r[0]: r for r in attr.monthly_averages(billing).collect()}
    debt = {r[0]: r for r in attr.customer_debt(billing, payment).collect()}
    assert (yearly[1].avg_billing_year, yearly[1].avg_kwh_year) == (72.0, 600.0)
    assert (monthly[1].avg_billing_month, monthly[1].avg_kwh_month) == (48.0, 400.0)
    assert debt[1].debt == 96.0
    ext = {r.business_partner_no: r for r in attr.customer_attributes_extended(
        partner, contract, switch, billing, payment, "2019-06-01").collect()}
    assert [ext[i].years_since_creation for i in (1, 2, 3)] == [1, 2, 0]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString(), df._jdf.queryExecution().executedPlan().toString()


def test_bills_and_payments_build_no_lists(spark, sf001):
    t = read_conformed_tables(spark, sf001, jobs.ATTRIBUTE_INPUTS)
    for summary in (attr.billing_summary(t["billing"]), attr.payment_summary(t["payment"])):
        _, plan = _plan(summary)
        assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_kwh_filter_reads_only_bills_and_partners(spark, sf001):
    optimized, plan = _plan(jobs.filter_kwh_range(spark, sf001))
    assert plan.count("FileScan parquet") == 2
    assert "billing_kwh" in optimized and "payment_date" not in optimized and "contract_start" not in optimized


def test_single_table_summaries(spark):
    partner, contract, switch, billing, payment = _small_tables(spark)
    c = {r.business_partner_no: r for r in attr.contract_summary(contract).collect()}
    assert (c[1].contract_amount, c[1].contracts, str(c[1].first_contract_date)) == (2, [101, 102], "2018-01-31")
    assert (c[1].amount_act, c[1].contracts_act) == (1, [101])
    assert (c[2].amount_act, c[2].contracts_act, c[2].first_contract_act_date) == (None, None, None)
    s = {r.business_partner_no: r.switch_amount for r in attr.switch_summary(switch).collect()}
    assert s == {1: 1, 2: 1}
    b = attr.billing_summary(billing).collect()
    assert [(r.avg_billing, r.avg_kwh, r.bill_qty) for r in b] == [(36.0, 300.0, 4)]
    assert [r.payment_qty for r in attr.payment_summary(payment).collect()] == [2]
    assert attr.active_contracts(contract).count() == 1 and attr.ended_contracts(contract).count() == 2


def test_activity_documents_round_trip(spark):
    from gridlake.functions.lists import activity_date_of, activity_json

    df = spark.createDataFrame([("Billing", "Bill Issued", 7, dt.date(2020, 2, 29), 2020, 2, 29)],
                               "activity_type string, activity_subtype string, activity_id bigint, "
                               "activity_date date, year int, month int, day int")
    doc = df.select(activity_json(df.columns).alias("d"))
    row = doc.select("d", activity_date_of("d").alias("back")).first()
    assert '"activity_date":"2020-02-29"' in row.d and row.back == dt.date(2020, 2, 29)


def test_index_rows_are_sorted_before_they_become_documents(spark):
    from gridlake.sources.files import activity_documents

    rows = spark.sql("SELECT 'Billing' AS activity_type, 'Bill Issued' AS activity_subtype, id AS activity_id, "
                     "date_add(DATE'2024-01-01', CAST(id AS INT)) AS activity_date, 2024 AS year, 1 AS month, 1 AS day FROM range(9)")
    plan = activity_documents(rows)._jdf.queryExecution().sparkPlan().toString()
    assert 0 <= plan.index(" AS value#") < plan.index("Sort [index_name")
