"""Graphs, change application and SQL dumps: DuckDB statements where SQL can
state the result, brute-force Python where it cannot."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from gridlake.operators import changes as chg
from gridlake.operators import graph
from gridlake.operators.conform import CONFORMED_SQL
from gridlake.plans import jobs
from tests.oracle import assert_matches_sql, assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (jobs.attribute_graph_vertices, graph.ATTRIBUTE_GRAPH_VERTICES_SQL),
    (jobs.attribute_graph_edges, graph.ATTRIBUTE_GRAPH_EDGES_SQL),
    (jobs.weighted_relations, graph.WEIGHTED_RELATIONS_SQL),
    (jobs.weighted_relations_sum, graph.WEIGHTED_RELATIONS_SUM_SQL),
    (jobs.activity_transitions, graph.ACTIVITY_TRANSITIONS_SQL),
    (jobs.apply_contract_changes, chg.APPLY_CONTRACT_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_job_matches_sql(spark, request, root_name, job, sql):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(job(spark, root), root, sql)


def test_weighted_graph_small_case(spark):
    df = spark.createDataFrame([("a", "b", 2, 1), ("b", "a", 5, 2), ("a", "a", 3, 3)], "src string, dst string, "
                                                                                       "weight bigint, ord bigint")
    last = {(r.a, r.b): r.weight for r in graph.weighted_graph(df).collect()}
    total = {(r.a, r.b): r.weight for r in graph.weighted_graph(df, combine="sum").collect()}
    assert last == {("a", "b"): 5, ("a", "a"): 3}
    assert total == {("a", "b"): 7, ("a", "a"): 3}


def test_activity_transition_law(spark, sf001):
    edges = jobs.activity_transitions(spark, sf001)
    timeline = jobs.customer_timeline(spark, sf001).where(F.col("activity_date").isNotNull())
    expected = timeline.count() - timeline.select("business_partner_no").distinct().count()
    assert edges.agg(F.sum("weight")).first()[0] == expected


def test_apply_changes_small_case(spark):
    cols = "op string, seq bigint, business_partner_no bigint, contract_no bigint, contract_type string, " \
           "contract_start_date string, contract_end_date string, contract_ebill_flag bigint"
    changes = spark.createDataFrame([
        ("I", 1, 1, 1, "a", "2020-01-01", "9999-01-01", 0), ("U", 3, 1, 1, "c", "2020-01-01", "9999-01-01", 0),
        ("U", 2, 1, 1, "b", "2020-01-01", "9999-01-01", 0), ("I", 1, 2, 2, "a", "2020-01-01", "9999-01-01", 0),
        ("D", 3, 2, 2, "a", "2020-01-01", "9999-01-01", 0), ("U", 2, 2, 2, "b", "2020-01-01", "9999-01-01", 1),
    ], cols)
    snapshot = changes.limit(0).drop("op", "seq")
    rows = chg.apply_contract_changes(snapshot, changes).collect()
    assert [(r.c_contract_no, r.c_contract_type, r.last_seq) for r in rows] == [(1, "c", 3)]


def _parse_dump_line(line: str, table: str):
    body = line.removeprefix(f"INSERT INTO table_{table} VALUES ").removesuffix(",")
    body = body.removeprefix("(").removesuffix(")")
    if body.strip() == "":
        return None
    return next(csv.reader(io.StringIO(body), quotechar='"', escapechar="\\", doublequote=False))


def test_export_insert_dump_loads_back(spark, sf001):
    lines = [r.line for r in jobs.export_insert_dump(spark, sf001).collect()]
    con = duck(sf001)
    con.execute("CREATE TABLE table_contract (c_business_partner_no BIGINT, c_contract_no BIGINT, "
                "c_contract_type VARCHAR, c_contract_start_date DATE, c_contract_end_date DATE, "
                "c_contract_ebill_flag BOOLEAN)")
    for line in lines:
        con.execute(line)
    assert_same_rows(
        [tuple(r) for r in con.execute("SELECT * FROM table_contract").fetchall()],
        rows_of_sql(sf001, CONFORMED_SQL["contract"]),
    )


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_attribute_export_roundtrip(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same_rows(rows_of_spark(jobs.attribute_export_roundtrip(spark, root)),
                     rows_of_spark(jobs._attributes(spark, root)))
