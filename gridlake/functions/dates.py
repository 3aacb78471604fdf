"""Calendar helpers used by the activity log, the attributes and the billing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contracts that are still running carry this end date instead of NULL.
OPEN_END_DATE = "9999-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(d: Column | str) -> list[Column]:
    """Year, month and day of month of a date, as ints; NULL for a NULL date."""
    d = _col(d)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def is_open_ended(end: Column | str) -> Column:
    """True when the end date lies in the year 9999 (a running contract).

    Written as a range on the date itself rather than ``year(end) = 9999`` so
    that Parquet can skip row groups on the comparison."""
    end = _col(end)
    return (end >= F.lit("9999-01-01").cast("date")) & (end <= F.lit("9999-12-31").cast("date"))


def has_ended(end: Column | str) -> Column:
    """True for a non-NULL end date outside the year 9999."""
    end = _col(end)
    return end.isNotNull() & ~is_open_ended(end)


def add_years(d: Column | str, n: Column | int) -> Column:
    """Adds whole years; 29 February moves to 1 March in a common year.

    ``add_months`` clamps to the month end (28 February), so a day is added
    back whenever the day of month changed."""
    d = _col(d)
    n = F.lit(n) if isinstance(n, int) else n
    shifted = F.add_months(d, (n * 12).cast("int"))
    return F.when(F.dayofmonth(shifted) != F.dayofmonth(d), F.date_add(shifted, 1)).otherwise(shifted)


def whole_years(start: Column | str, as_of: Column | str) -> Column:
    """Completed years from ``start`` to ``as_of``, truncated toward zero.

    An anniversary counts once reached; a 29 February start reaches it on
    28 February, because ``months_between`` treats two month ends as whole
    months."""
    start, as_of = _col(start), _col(as_of)
    return (F.months_between(as_of, start) / 12).cast("int")


def as_date(value) -> Column:
    """A literal date from ``yyyy-MM-dd`` text or a ``datetime.date``."""
    return F.lit(str(value)).cast("date")


def daily_index_name(d: Column | str, prefix: str) -> Column:
    """Search index name for a day: the prefix followed by the ISO date."""
    return F.concat(F.lit(prefix), F.date_format(_col(d), "yyyy-MM-dd"))
