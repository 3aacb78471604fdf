"""Column helpers and single-step operators on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridlake.functions import (
    add_years,
    format_list,
    parse_date,
    parse_list_column,
    parse_number,
    whole_years,
)
from gridlake.operators.conform import drop_null_fields, resolve_choice


def test_date_and_number_rules(spark):
    df = spark.createDataFrame(
        [("x", "+3.5e+02"), ("0000-00-00", "1.5d"), ("2019-01-02 00:00:00", " 12 "), (" 2019-02-28 ", "12,5"),
         ("2019-02-30", "NaN"), ("02.01.2019", "n/a"), ("", ""), (None, None), ("2019-01-02T00:00", "-0.25")],
        "d string, n string")
    got = [(r.d, r.n) for r in df.select(parse_date("d").alias("d"), parse_number("n").alias("n")).collect()]
    assert got == [(None, 350.0), (None, None), (dt.date(2019, 1, 2), 12.0), (dt.date(2019, 2, 28), None),
                   (None, None), (None, None), (None, None), (None, None), (None, -0.25)]


def test_add_years_and_whole_years(spark):
    df = spark.createDataFrame([(dt.date(2016, 2, 29),)], "d date")
    row = df.select(add_years("d", 1).alias("a"), add_years("d", 4).alias("b"),
                    whole_years(F.col("d"), F.lit("2017-02-28").cast("date")).alias("w"),
                    whole_years(F.col("d"), F.lit("2017-02-27").cast("date")).alias("v")).first()
    assert (row.a, row.b, row.w, row.v) == (dt.date(2017, 3, 1), dt.date(2020, 2, 29), 1, 0)


def test_list_text_round_trip(spark):
    df = spark.createDataFrame([([1, 2],), ([],), (None,)], "a array<bigint>")
    text = [r.t for r in df.select(format_list("a").alias("t")).collect()]
    assert text == ["[1, 2]", "[]", None]
    back = spark.createDataFrame([(t,) for t in text] + [("[3, x]",)], "t string")
    assert [r.a for r in back.select(parse_list_column("t", "bigint").alias("a")).collect()] == [
        [1, 2], [], None, [3, None]]


def test_resolve_choice_builds_a_struct_of_observed_types(spark):
    df = spark.createDataFrame([(1, "1"), (2, '"a"'), (3, None)], "id int, j string").select(
        "id", F.parse_json("j").alias("v"))
    rows = {r.id: r.v for r in resolve_choice(df, ["v"]).collect()}
    assert rows[1].asDict() == {"long": 1, "string": None}
    assert rows[2].asDict() == {"long": None, "string": "a"}
    assert rows[3].asDict() == {"long": None, "string": None}
    single = spark.createDataFrame([("1",), ("2",)], "j string").select(F.parse_json("j").alias("v"))
    assert resolve_choice(single, ["v"]).schema["v"].dataType.simpleString() == "bigint"


def test_drop_null_fields_drops_columns_not_rows(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, "x")], "a int, b string, c string")
    out = drop_null_fields(df)
    assert out.columns == ["a", "c"] and out.count() == 2
    empty = spark.createDataFrame([], "a int, b string")
    assert drop_null_fields(empty).columns == ["a", "b"]


def test_filling_keeps_types_and_large_numbers(spark):
    from gridlake.operators.explore import fill_nulls

    rows = [(2**60 + 1, float("nan"), None, None, "1.50"), (None, 2.5, "x", 7, None)]
    table = spark.createDataFrame(rows, "a bigint, b double, c string, d int, e string").withColumn("e", F.col("e").cast("decimal(5,2)"))
    found = fill_nulls(table)
    assert found.schema.simpleString() == table.schema.simpleString()
    assert [tuple(map(str, r)) for r in found.collect()] == [(str(2**60 + 1), "0.0", "None", "0", "1.50"), ("0", "2.5", "x", "7", "0.00")]
    assert fill_nulls(table, 3, ["a"]).collect()[1].a == 3
