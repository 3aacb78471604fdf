"""Broadcasting only what is proven small.

A broadcast side is copied to every executor, so its size must not grow
with the data.  ``broadcast_if_small`` counts the rows of a candidate first
(the count is cheap for the configuration tables it is meant for) and
broadcasts only under the bound; above it the join is left to the planner,
which shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
