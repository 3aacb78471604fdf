"""Relationship graphs as vertex and edge tables.

Graphs stay distributed: vertices and edges are DataFrames, undirected
edges are stored once with ``a <= b`` (binary text order), and weights come
from aggregates rather than from a graph held in one process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.dates import as_date, whole_years

# Colours used to draw each vertex kind.
AGE_COLOUR, PLACE_COLOUR, CUSTOMER_COLOUR = "blue", "red", "yellow"


# A run of exactly five digits followed by a blank; the place is what follows, up to a semicolon.
PLACE_PATTERN = r"(^|[^0-9])[0-9]{5} ([^;]*)"


def age_group(birth: Column, as_of) -> Column:
    """Age band at ``as_of``: ``age <30``, ``age 30-44``, ``age 45-59`` or ``age 60+``; NULL without a date."""
    age = whole_years(birth, as_date(as_of))
    return (
        F.when(birth.isNull(), F.lit(None).cast("string"))
        .when(age < 30, F.lit("age <30"))
        .when(age < 45, F.lit("age 30-44"))
        .when(age < 60, F.lit("age 45-59"))
        .otherwise(F.lit("age 60+"))
    )


def place_of(address: Column) -> Column:
    """Place in a one-line address: the text after the first run of five
    digits and a blank, up to the first ``;`` or the end, trimmed; NULL if absent."""
    return F.when(address.rlike(PLACE_PATTERN), F.trim(F.regexp_extract(address, PLACE_PATTERN, 2)))


def graph_vertices(values: DataFrame) -> DataFrame:
    """Every non-empty value becomes a vertex.  ``values`` holds (vertex,
    source_order, colour); a value of several sources takes the colour of the
    last of them."""
    named = values.where(F.col("vertex").isNotNull() & (F.col("vertex") != ""))
    return named.groupBy("vertex").agg(F.max_by("colour", "source_order").alias("colour"))


def customer_vertices(partner: DataFrame, as_of) -> DataFrame:
    """Coloured vertices of the attribute graph: age groups, places, then
    customers.  One scan unfolds each customer row into its vertices.  Both
    ends of every edge in ``customer_edges`` are among them."""
    sources = [(age_group(F.col("business_partner_birthdate"), as_of), AGE_COLOUR),
               (place_of(F.col("business_partner_address")), PLACE_COLOUR),
               (F.col("business_partner_no").cast("string"), CUSTOMER_COLOUR)]
    return graph_vertices(partner.select(F.inline(F.array(*[
        F.struct(value.alias("vertex"), F.lit(i).alias("source_order"), F.lit(colour).alias("colour"))
        for i, (value, colour) in enumerate(sources)]))))


def undirected(src: Column, dst: Column) -> list[Column]:
    """(a, b) = (smaller, larger) end by binary text order.  ``least`` skips
    NULLs, so callers drop edges with a NULL end first."""
    return [F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")]


def graph_edges(pairs: DataFrame) -> DataFrame:
    """Undirected, de-duplicated edges from (src, dst) pairs; pairs with a NULL
    or empty end are skipped."""
    present = F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != "") & (F.col("dst") != "")
    return pairs.where(present).select(*undirected(F.col("src"), F.col("dst"))).distinct()


def customer_edges(partner: DataFrame, as_of) -> DataFrame:
    """Customer-to-age-group and customer-to-place edges of the attribute graph, in one scan."""
    ends = F.array(age_group(F.col("business_partner_birthdate"), as_of), place_of(F.col("business_partner_address")))
    return graph_edges(partner.select(F.col("business_partner_no").cast("string").alias("src"),
                                      F.explode(ends).alias("dst")))


def weighted_graph(df: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
                   order: str = "ord", combine: str = "last") -> DataFrame:
    """Undirected weighted edges; self-loops allowed.  A pair given more than
    once (either direction) keeps the weight of its last row by ``order``
    (``combine="last"``) or adds its weights (``combine="sum"``)."""
    grouped = df.groupBy(*undirected(F.col(src), F.col(dst)))
    if combine == "last":
        out = grouped.agg(F.max_by(F.col(weight), F.col(order)).alias("weight"))
    elif combine == "sum":
        out = grouped.agg(F.sum(F.col(weight)).alias("weight"))
    else:
        raise ValueError("combine must be 'last' or 'sum'")
    return out.select("a", "b", F.col("weight").cast("bigint").alias("weight"))


def activity_graph(timeline: DataFrame, key: str = "business_partner_no") -> DataFrame:
    """Undirected edge weights between activity types: how often one type
    directly follows another in a customer's history, ordered by date, type,
    subtype and id.  Rows with a NULL date are left out.

    Because the order starts with date and type, a customer's history is a
    run of (date, type) groups: a group of n rows adds n-1 self-loop steps,
    and each group follows the one before it.  So the rows are first counted
    per (customer, date, type), partially before the shuffle, and a ``lag``
    over those counts gives the steps between groups.  The ordered window
    sees one row per customer, date and type, so no task ever sorts all of a
    busy customer's activities."""
    dated = timeline.where(F.col("activity_date").isNotNull())
    groups = dated.groupBy(key, "activity_date", "activity_type").agg(F.count(F.lit(1)).alias("n"))
    history = Window.partitionBy(key).orderBy("activity_date", "activity_type")
    following = groups.select(F.lag("activity_type").over(history).alias("prev"), "activity_type", "n")
    # few rows from here on: one per pair of types
    pairs = following.groupBy("prev", "activity_type").agg(F.count("prev").alias("steps"), F.sum(F.col("n") - 1).alias("loops"))
    edges = pairs.select(F.inline(F.array(
        F.struct(*undirected(F.coalesce("prev", "activity_type"), F.col("activity_type")), F.col("steps").alias("w")),
        F.struct(F.col("activity_type").alias("a"), F.col("activity_type").alias("b"), F.col("loops").alias("w")))))
    return edges.where("w > 0").groupBy("a", "b").agg(F.sum("w").cast("bigint").alias("weight"))


# ---------------------------------------------------------------- result statements (DuckDB)

def _result_statements() -> dict[str, str]:
    from gridlake.functions.sql_text import conformed_sql
    from gridlake.operators.activities import CUSTOMER_TIMELINE_SQL

    bp = conformed_sql("business_partner")
    age = ("CASE WHEN business_partner_birthdate IS NULL THEN NULL "
           "WHEN y < 30 THEN 'age <30' WHEN y < 45 THEN 'age 30-44' WHEN y < 60 THEN 'age 45-59' ELSE 'age 60+' END")
    years = ("datediff('year', business_partner_birthdate, DATE '2025-01-01') - CASE WHEN "
             "strftime(business_partner_birthdate, '%m%d') > '0101' THEN 1 ELSE 0 END")
    place = (f"CASE WHEN regexp_matches(business_partner_address, '{PLACE_PATTERN}') THEN "
             f"trim(regexp_extract(business_partner_address, '{PLACE_PATTERN}', 2)) END")
    base = (f"p AS (SELECT CAST(business_partner_no AS VARCHAR) AS cust, {place} AS place, "
            f"{age} AS age FROM (SELECT *, {years} AS y FROM ({bp})))")
    vertices = f"""WITH {base},
v AS (SELECT age AS vertex, 0 AS o, 'blue' AS colour FROM p UNION ALL SELECT place, 1, 'red' FROM p
      UNION ALL SELECT cust, 2, 'yellow' FROM p)
SELECT vertex, arg_max(colour, o) AS colour FROM v WHERE vertex IS NOT NULL AND vertex <> '' GROUP BY vertex"""
    edges = f"""WITH {base},
e AS (SELECT cust AS s, age AS d FROM p UNION ALL SELECT cust, place FROM p)
SELECT DISTINCT least(s, d) AS a, greatest(s, d) AS b FROM e
WHERE s IS NOT NULL AND d IS NOT NULL AND s <> '' AND d <> ''"""
    last = """SELECT least(src, dst) AS a, greatest(src, dst) AS b, CAST(arg_max(weight, ord) AS BIGINT) AS weight
FROM relation_weights GROUP BY 1, 2"""
    total = """SELECT least(src, dst) AS a, greatest(src, dst) AS b, CAST(sum(weight) AS BIGINT) AS weight
FROM relation_weights GROUP BY 1, 2"""
    transitions = f"""WITH t AS ({CUSTOMER_TIMELINE_SQL}),
s AS (SELECT activity_type AS cur, lag(activity_type) OVER (PARTITION BY business_partner_no
        ORDER BY activity_date, activity_type, activity_subtype, activity_id) AS prev
      FROM t WHERE activity_date IS NOT NULL)
SELECT least(prev, cur) AS a, greatest(prev, cur) AS b, CAST(count(*) AS BIGINT) AS weight FROM s
WHERE prev IS NOT NULL GROUP BY 1, 2"""
    return {"attribute_graph_vertices": vertices, "attribute_graph_edges": edges, "weighted_relations": last,
            "weighted_relations_sum": total, "activity_transitions": transitions}


_STATEMENTS = _result_statements()

# DuckDB statements of what each query returns, over the landed tables as views.
ATTRIBUTE_GRAPH_VERTICES_SQL = _STATEMENTS["attribute_graph_vertices"]
ATTRIBUTE_GRAPH_EDGES_SQL = _STATEMENTS["attribute_graph_edges"]
WEIGHTED_RELATIONS_SQL = _STATEMENTS["weighted_relations"]
WEIGHTED_RELATIONS_SUM_SQL = _STATEMENTS["weighted_relations_sum"]
ACTIVITY_TRANSITIONS_SQL = _STATEMENTS["activity_transitions"]
