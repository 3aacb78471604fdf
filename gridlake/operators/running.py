"""Running totals in order without bringing one key's rows into one task.

A single window per key would sort a customer holding a large share of all
rows in one task.  Here each key's rows are cut into stretches that follow one
another in the order asked for: all rows that agree in the leading order columns
and whose number lies in the same range of ``STRETCH`` numbers.  Totals per
stretch are small and are added up in order; the rows themselves are only
ordered within their stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 1 << 16
_LAST = 2**62


def _code(column: Column, kind: str) -> Column:
    """A long that orders like the column, NULL last; text is left as it is."""
    if kind == "string":
        return column
    whole = F.unix_date(column) if kind == "date" else column
    return F.coalesce(whole.cast("bigint"), F.lit(_LAST))


def with_total_before(rows: DataFrame, keys: list[str], leading: list[str], number: str, last: list[str], amount: str | Column, name: str,
                      stretch: int = STRETCH) -> DataFrame:
    """``rows`` with ``name``: the sum of ``amount`` over the rows of the same
    ``keys`` that come earlier by the columns ``leading``, ``number`` and
    ``last``, ascending with NULL last; rows equal in all of them come in any
    order.  Text among ``leading`` must not be NULL.

    The join and the final window share one partitioning, so rows are
    shuffled once."""
    kinds = dict(rows.dtypes)
    groups = {f"_g{i}": _code(F.col(c), kinds[c]) for i, c in enumerate([*keys, *leading])}
    groups["_stretch"] = F.coalesce(F.floor(F.col(number) / stretch).cast("bigint"), F.lit(_LAST))
    marked = rows.select("*", *(c.alias(g) for g, c in groups.items()), (F.col(amount) if isinstance(amount, str) else amount).alias("_amount"))
    names = list(groups)
    earlier = Window.partitionBy(*names[: len(keys)]).orderBy(*names[len(keys):]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = marked.groupBy(*names).agg(F.sum("_amount").alias("_total")).select(
        *names, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*names).orderBy(*(F.col(c).asc_nulls_last() for c in (number, *last))).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_offset") + F.coalesce(F.sum("_amount").over(within), F.lit(0))
    return marked.join(offsets, names).withColumn(name, total).select(*rows.columns, name)
