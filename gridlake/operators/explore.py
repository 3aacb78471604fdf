"""Exploring the attribute table: projections, ranges, previews and the
numeric feature matrix that segmentation starts from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.segments import WIDE_FEATURES as FEATURES


def select_columns(df: DataFrame, include: Sequence[str] | None = None,
                   exclude: Sequence[str] | None = None) -> DataFrame:
    """Projects by a list of names or columns (in list order) or by exclusion (in table order)."""
    if include is not None:
        return df.select(*include)
    return df.drop(*(exclude or []))


def filter_open_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows with ``lo < col < hi``; both ends and NULL excluded."""
    return df.where((F.col(col) > lo) & (F.col(col) < hi))


def fill_nulls(df: DataFrame, value: float = 0, columns: Sequence[str] | None = None) -> DataFrame:
    """Replaces NULL and NaN in numeric columns (or the listed ones) by
    ``value``; every column keeps its type and its other values."""
    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    numeric = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
    names = columns if columns is not None else [c for c, kind in kinds.items() if kind.split("(")[0] in numeric]

    def filled(c: str):
        known = F.nanvl(c, F.lit(None).cast(kinds[c])) if kinds[c] in ("float", "double") else F.col(c)
        return F.coalesce(known, F.lit(value).cast(kinds[c])).alias(c)

    return df.select(*[filled(c) if c in names else F.col(c) for c in df.columns])


def feature_matrix(attributes: DataFrame, features: Sequence[str] = FEATURES,
                   id_col: str = "business_partner_no") -> DataFrame:
    """Id plus the features as doubles, NULL and NaN replaced by 0, unscaled."""
    numbers = select_columns(attributes, [id_col, *(F.col(c).cast("double").alias(c) for c in features)])
    return fill_nulls(numbers, 0, features)


def preview(df: DataFrame, n: int, order_by: Sequence, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in an explicit, repeatable order, numbered from 1.

    A top-n of a global order: each task keeps its own best ``n`` before the
    single final sort, so only n rows per task move."""
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- result statements (DuckDB)

def _result_statements() -> dict[str, str]:
    from gridlake.operators.attributes import CUSTOMER_ATTRIBUTES_SQL

    a = f"a AS ({CUSTOMER_ATTRIBUTES_SQL})"
    feats = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0) AS {c}" for c in FEATURES)
    return {
        "preview_top_consumers": f"""WITH {a}
SELECT CAST(row_number() OVER (ORDER BY avg_kwh DESC NULLS LAST, business_partner_no ASC NULLS LAST) AS INTEGER)
       AS rank, business_partner_no, business_partner_name, avg_kwh, avg_billing, bill_qty
FROM a ORDER BY avg_kwh DESC NULLS LAST, business_partner_no ASC NULLS LAST LIMIT 20""",
        "filter_kwh_range": f"""WITH {a}
SELECT business_partner_no, avg_kwh, avg_billing FROM a WHERE avg_kwh > 6000 AND avg_kwh < 8000""",
        "feature_matrix": f"""WITH {a} SELECT business_partner_no, {feats} FROM a""",
    }


_STATEMENTS = _result_statements()

# DuckDB statements of what each query returns, over the landed tables as views.
PREVIEW_TOP_CONSUMERS_SQL = _STATEMENTS["preview_top_consumers"]
FILTER_KWH_RANGE_SQL = _STATEMENTS["filter_kwh_range"]
FEATURE_MATRIX_SQL = _STATEMENTS["feature_matrix"]
