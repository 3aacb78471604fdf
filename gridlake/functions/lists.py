"""List columns as text and back, for CSV exports of the attribute table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_list(c: Column | str) -> Column:
    """``[1, 2]`` style text for an array; NULL stays NULL, an empty array is ``[]``."""
    arr = _col(c)
    return F.concat(F.lit("["), F.array_join(F.transform(arr, lambda x: x.cast("string")), ", "), F.lit("]"))


def parse_list_column(c: Column | str, element_type: str) -> Column:
    """Typed array from ``[1, 2]`` style text; ``[]`` is empty, NULL stays NULL.

    Elements that do not cast to ``element_type`` become NULL elements."""
    text = F.trim(_col(c))
    inner = F.trim(F.regexp_replace(text, r"^\[|\]$", ""))
    items = F.split(inner, ",")
    parsed = F.transform(items, lambda x: F.trim(x).try_cast(element_type))
    empty = F.array().cast(f"array<{element_type}>")
    return F.when(text.isNull(), F.lit(None).cast(f"array<{element_type}>")).when(inner == "", empty).otherwise(parsed)


def activity_json(cols: list[str]) -> Column:
    """One activity as a JSON document (dates as ``yyyy-MM-dd``)."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"dateFormat": "yyyy-MM-dd"})


def activity_date_of(document: Column | str) -> Column:
    """The activity date read back from a JSON document."""
    return F.get_json_object(_col(document), "$.activity_date").try_cast("date")
