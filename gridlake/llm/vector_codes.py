"""Product codes for vectors: each vector is cut into parts, and each part is
named by the nearest of a few hundred codebook entries.

Components are read as whole numbers (``SCALE`` steps a unit), so sums,
centres and distances are exact and do not depend on how rows are dealt out.
Codebooks start from the vectors with the smallest keys and are refined by
assigning all parts and moving every entry to the mean of its parts.

The nearest entry is found with memoised grid cells.  A part is hashed to its
cell of width ``CELL``.  For a cell met for the first time, the smallest and the
largest distance that each entry can have to a point of the cell are bounded;
an entry stays if its smallest distance is not above some entry's largest.
The cell's remaining entries are remembered, and only they are measured exactly.
Repeated and nearly repeated vectors share cells.  A task remembers
``CELLS_KEPT`` cells of a part and starts afresh beyond that.

Vectors that are NULL or hold NULL or non-finite components are left out.
Shorter vectors than the longest one are filled up with zeros, as is a length
that the parts do not divide.  Components beyond ``+-LARGEST`` steps count as
that.  With fewer vectors than entries, there are as many entries as vectors.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from gridlake.llm.tables import saved
from gridlake.llm.words import mix

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
CELL = 32
CELLS_KEPT = 1 << 16
LARGEST = 1 << 26

_BLOCK = 4096


class _NearestEntry:
    """Finds the nearest of one part's codebook entries; ties go to the lower index."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell = entries, cell
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.remaining = np.zeros((0, len(self.entries)), bool)

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to some point of each cell (cell, entry).
        Every point of a cell is within half its diagonal of its centre."""
        centre, entries = (cells + 0.5) * self.cell, self.entries.astype(float)
        sizes = (centre**2).sum(axis=1)[:, None] + (entries**2).sum(axis=1)
        apart, rounding = sizes - 2 * centre @ entries.T, 1e-12 * sizes
        reach = self.cell * cells.shape[1] ** 0.5 / 2 + 1e-6
        least = np.sqrt(np.maximum(apart - rounding, 0)) - reach
        most = np.sqrt(np.maximum(apart + rounding, 0)) + reach
        return least <= most.min(axis=1, keepdims=True)

    def _recall(self, x: np.ndarray) -> np.ndarray:
        """The remaining entries of each part's cell, remembered or worked out."""
        cells = x // self.cell
        keys = np.zeros(len(x), np.uint64)
        for column in cells.T:
            keys = mix(keys + column.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        different, one, back = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) + len(different) > CELLS_KEPT:
            self.forget()
        at = np.minimum(np.searchsorted(self.known, different), max(len(self.known) - 1, 0))
        new = self.known[at] != different if len(self.known) else np.ones(len(different), bool)
        keys = np.concatenate([self.known, different[new]])
        order = np.argsort(keys)
        self.remaining = np.concatenate([self.remaining, self._undominated(cells[one[new]])])[order]
        self.known = keys[order]
        return self.remaining[np.searchsorted(self.known, different)][back]

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry and squared distance to it, for every row."""
        nearest, distance = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        for a in range(0, len(x), _BLOCK):
            block = x[a : a + _BLOCK]
            row, entry = np.nonzero(self._recall(block))
            exact = ((block[row] - self.entries[entry]) ** 2).sum(axis=1)
            first = np.searchsorted(row, np.arange(len(block)))
            least = np.minimum.reduceat(exact, first)
            hit = np.flatnonzero(exact == least[row])
            nearest[a : a + _BLOCK] = entry[hit[np.searchsorted(row[hit], np.arange(len(block)))]]
            distance[a : a + _BLOCK] = least
        return nearest, distance


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """(part, row, component) of a column of equally long lists."""
    return column.flatten().to_numpy().reshape(len(column), parts, -1).transpose(1, 0, 2)


def _moved(numbers: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry at the mean of its parts, rounded down; unused ones unchanged.
    A task sends one sum per entry and component, whatever its number of rows."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = [_NearestEntry(book) for book in codebooks]
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for part, x in enumerate(_parts(batch.column(0), parts) if batch.num_rows else []):
                nearest, _ = find[part](x)
                order = np.argsort(nearest, kind="stable")
                used, first = np.unique(nearest[order], return_index=True)
                total[part, used, :width] += np.add.reduceat(x[order], first, axis=0)
                total[part, used, width] += np.diff([*first, len(x)])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["place", "total"])

    total = np.zeros(parts * entries * (width + 1), np.int64)
    for row in numbers.select("numbers").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        total[row["place"]] = row["total"]
    total = total.reshape(parts, entries, width + 1)
    return np.where(total[..., width:] > 0, total[..., :width] // np.maximum(total[..., width:], 1), codebooks)


def encode_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: tuple[str | Column, ...] = ("vec_id",),
                   parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The columns ``keep`` of every usable row with ``codes`` (an entry per part)
    and ``error`` (squared distance to them, in steps), and the codebooks
    (part, entry, component)."""
    v = F.col("vector")
    usable = vectors.select(F.struct(*keep).alias("row"), F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")) \
        .where(v.isNotNull() & F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    size = max(-(-longest // parts), 1) * parts
    steps = F.transform(v, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * SCALE))).cast("long"))
    filled = F.concat(steps, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))).alias("numbers")
    numbers = saved(usable.select("row", "id", filled), "vector-numbers")
    start = numbers.orderBy(F.col("id").asc_nulls_last(), "numbers").limit(entries).select("numbers").collect()
    codebooks = np.array([r["numbers"] for r in start], np.int64).reshape(len(start), parts, -1 if start else 1).transpose(1, 0, 2)
    for _ in range(rounds if start else 0):
        codebooks = _moved(numbers, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = [_NearestEntry(book) for book in codebooks]
        for batch in batches:
            if batch.num_rows:
                found = [find[part](x) for part, x in enumerate(_parts(batch.column(1), parts))]
                codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), codes.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(sum(d for _, d in found))], ["row", "codes", "error"])

    rows = numbers.select("row", "numbers")
    coded = rows.mapInArrow(encode, rows.select("row").schema.add("codes", ArrayType(IntegerType())).add("error", "long"))
    return coded.select("row.*", "codes", "error"), codebooks
