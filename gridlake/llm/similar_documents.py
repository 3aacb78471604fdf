"""Joining documents whose word n-gram sets overlap by a Jaccard share.

A document's n-grams are hashed into ``GROUPS`` groups; the group counts are a
point.  Two sets share at most the sum of the smaller counts, coordinate by
coordinate, so points rule out most pairs before any text is compared.  Points
are kept in R-trees: a page of the tree has the largest count per coordinate
of its points, and is skipped if even these allow too small an overlap.

Points of unrelated texts lie too close together for one tree over a large
corpus, so there is a tree per cell: documents are in a common cell if several
minimum hashes agree.  There are as many cells per document as it takes for a
pair right at the threshold to miss all common ones with a chance of 1e-9.

Equal sets are one set from the start.  Pairs that survive are verified on the
texts, in two steps: first every set of a cell against the cell's most central
ones, then, between sets that are not connected by then, every other pair the
trees allow.  A large group of near copies so costs one comparison per copy.

A task holds about ``GROUP_POINTS`` points of a cell at once; those of a larger
cell are dealt out to several groups.  In the first step the central sets of
its groups are compared again, level by level, until one group is left.  In the
second step there is a tree per group, and every set outside the cell's largest
connected part searches all of them.

NULL texts, empty ones and those of blanks have no n-grams and are linked to
nothing; a text of fewer than ``n`` words is one n-gram.  Repeated rows are
linked as they have equal sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.components import connected_components
from gridlake.llm.tables import saved
from gridlake.llm.words import Block, alphabet, distinct, mix, word_blocks
from gridlake.operators.sizing import broadcast_if_small

GROUPS = 128
MISSED = 1e-9
GROUP_POINTS = 1024
#: Rows of the broadcast that picks the texts to compare; beyond it they are shuffled.
MOST_BROADCAST = 1 << 20

_AGREEING = 4
_PAGE = 32
_WORDS = alphabet(lower=True)


def _sets(block: Block, n: int) -> list[np.ndarray]:
    """The different n-gram hashes of every row, in order."""
    hashes, bounds = block.ngrams(n)
    sets = [hashes[bounds[i] : bounds[i + 1]] for i in range(block.rows())]
    for i in np.flatnonzero((np.diff(bounds) == 0) & (np.diff(block.bounds) > 0)):
        whole = np.uint64(0)
        for h in block.hashes[block.bounds[i] : block.bounds[i + 1]]:
            whole = mix(np.array([whole]) + h)[0]
        sets[i] = np.array([whole])
    return [distinct(s) for s in sets]


def _sketch(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """id, size, set (a hash of the n-gram set), point and cells of every row."""
    cells = ceil(log(MISSED) / log(1 - (percent / 100) ** _AGREEING))
    factors = np.random.default_rng(7).integers(1, 1 << 62, (cells, _AGREEING), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), _WORDS):
                sets = _sets(block, n)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                names, keys = np.zeros(len(sets), np.uint64), np.zeros((cells, len(sets)), np.uint64)
                if len(full):
                    every = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    names[full] = mix(np.add.reduceat(every, starts) + sizes[full].astype(np.uint64))
                    for cell in range(cells):
                        key = np.full(len(full), cell, np.uint64)
                        for factor in factors[cell]:
                            key = mix(key + np.minimum.reduceat(every * factor, starts))
                        keys[cell, full] = key
                points = [np.bincount((s & np.uint64(GROUPS - 1)).astype(int), minlength=GROUPS).astype(np.uint32).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows()), pa.array(sizes), pa.array(names.view(np.int64)), pa.array(points, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * cells), pa.array(keys.T.ravel().view(np.int64)))],
                    ["id", "size", "set", "point", "cells"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, size long, set long, point binary, cells array<long>")


def _enough(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether an overlap is ``percent`` of the union of sets with so many members together."""
    return overlap * (100 + percent) >= percent * sizes


def central_pairs(points: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of a central point and each point that may overlap it enough;
    those left over get further central points."""
    left, pairs = np.arange(len(points)), []
    for turn in range(len(points)):
        if len(left) < 2:
            break
        x = points[left]
        centre = int(np.abs(x - np.median(x, axis=0)).sum(axis=1).argmin()) if turn < 3 else 0
        near = _enough(np.minimum(x, x[centre]).sum(axis=1), sizes[left] + sizes[left[centre]], percent)
        near[centre] = True
        pairs += [(int(left[centre]), int(i)) for i in left[near] if i != left[centre]]
        left = left[~near]
    return pairs


class PointTree:
    """An R-tree of points, packed by size and then by coordinates."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort([points[:, 0], points[:, 1], sizes])
        self.points, self.sizes = points[self.order], sizes[self.order]
        starts = np.arange(0, len(sizes), _PAGE)
        self.highest, self.smallest = np.maximum.reduceat(self.points, starts), self.sizes[starts]

    def near(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """The points whose sets may overlap enough with that of ``point``."""
        pages = np.flatnonzero(_enough(np.minimum(self.highest, point).sum(axis=1), self.smallest + size, percent))
        at = (pages[:, None] * _PAGE + np.arange(_PAGE)).ravel()
        at = at[at < len(self.sizes)]
        return self.order[at[_enough(np.minimum(self.points[at], point).sum(axis=1), self.sizes[at] + size, percent)]]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """group, asks and rows of every stretch of equal ``group`` and ``asks``,
    the first two columns.  A batch ends a stretch."""
    for batch in batches:
        groups, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(groups) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(groups)], strict=True):
            if end > start:
                yield int(groups[start]), bool(asks[start]), batch.slice(start, end - start)


def _points(rows: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """set, size and point of all ``rows``."""
    table = pa.Table.from_batches(rows)
    points = np.frombuffer(b"".join(table["point"].to_pylist()), np.uint32).reshape(-1, GROUPS)
    return table["set"].to_numpy(), table["size"].to_numpy(), points.astype(np.int32)


def _pair_batch(a: np.ndarray, b: np.ndarray, centres: np.ndarray, cell: int | None) -> pa.RecordBatch:
    """Pairs of sets, smaller one first, then a row with ``cell`` per centre."""
    none = len(centres)
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([np.minimum(a, b), centres])),
        pa.array(np.concatenate([np.maximum(a, b), centres])),
        pa.array([None] * len(a) + [cell] * none, pa.int64())], ["a", "b", "cell"])


def _group(rows_in_cell: Column, group_points: int) -> tuple[Column, Column]:
    """How many groups a cell has, and the one that a set is dealt to."""
    groups = F.ceil(rows_in_cell / F.lit(group_points))
    return groups, F.pmod(F.xxhash64("set"), groups)


def _by_group(rows: DataFrame) -> DataFrame:
    """``rows`` dealt to tasks by group, in each group those that ask last."""
    return rows.repartition("group").sortWithinPartitions("group", "asks")


def _central_candidates(cells: DataFrame, points: DataFrame, percent: int, group_points: int) -> DataFrame:
    """Pairs (a, b) of a central set and those near it, from ``cells`` (cell,
    set, n: sets in the cell)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs_of(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            names, sizes, x = _points(rows)
            centre, other = np.array(central_pairs(x, sizes, percent), int).reshape(-1, 2).T
            cell = rows[0]["cell"][0].as_py()
            return _pair_batch(names[centre], names[other], names[np.unique(centre) if cell is not None else []].astype(np.int64), cell)

        waiting, last = [], None
        for group, _, rows in _runs(batches):
            if waiting and group != last:
                yield pairs_of(waiting)
                waiting = []
            last = group
            waiting.append(rows)
        if waiting:
            yield pairs_of(waiting)

    pairs = None
    while True:
        groups, group = _group(F.col("n"), group_points)
        # only cells of several groups have their central sets compared again
        dealt = cells.join(points, "set").select(F.xxhash64("cell", group).alias("group"), F.lit(False).alias("asks"), "set", "size", "point",
                                                 F.when(groups > 1, F.col("cell")).alias("cell"))
        found = saved(_by_group(dealt).mapInArrow(compare, "a long, b long, cell long").distinct(), "central-pairs")
        near = found.where("cell IS NULL").select("a", "b")
        pairs = near if pairs is None else pairs.unionByName(near)
        centres = found.where("cell IS NOT NULL").select("cell", F.col("a").alias("set"))
        cells = centres.join(centres.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1"), "cell")
        if cells.isEmpty():
            return pairs


def _other_candidates(cells: DataFrame, points: DataFrame, percent: int, group_points: int) -> DataFrame:
    """All different pairs (a, b) of sets in a common cell that are in different
    parts and may overlap enough, from ``cells`` (cell, set, part)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, last, tree = [], None, None
        for group, asks, rows in _runs(batches):
            if group != last:
                members, last, tree = [], group, None
            if not asks:
                members.append(rows)
                continue
            if not members:
                continue
            if tree is None:
                names, sizes, x = _points(members)
                parts, tree = pa.Table.from_batches(members)["part"].to_numpy(), PointTree(x, sizes)
            a, b = [], []
            for name, size, point, part in zip(*_points([rows]), rows["part"].to_numpy(), strict=True):
                near = tree.near(point, size, percent)
                near = near[parts[near] != part]
                a.append(np.full(len(near), name))
                b.append(names[near])
            yield _pair_batch(np.concatenate(a), np.concatenate(b), np.zeros(0, np.int64), None)

    sizes = cells.groupBy("cell", "part").agg(F.count("*").alias("n"))
    several = sizes.groupBy("cell").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts")) \
        .where("parts > 1")
    groups, group = _group(F.col("n"), group_points)
    split = cells.join(several.hint("rebalance"), "cell").join(points, "set")
    asking = split.where("part <> main").withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), groups - 1)))
    dealt = split.withColumn("to", group).withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)))
    return saved(_by_group(dealt.select(F.xxhash64("cell", "to").alias("group"), "asks", "set", "size", "point", "part"))
                 .mapInArrow(compare, "a long, b long, cell long").select("a", "b").distinct(), "other-pairs")


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose n-gram sets overlap enough.  ``texts`` has one
    text (id, set, text) for each set."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[s for block in word_blocks(batch.column(c), _WORDS) for s in _sets(block, n)] for c in (2, 3)]
            good = []
            for x, y in zip(*sets, strict=True):
                both = np.concatenate([x, y])
                both.sort()
                good.append(bool(_enough(np.array((both[1:] == both[:-1]).sum()), np.array(len(both)), percent)))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    of_a = pairs.join(texts.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a")
    return of_a.join(texts.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b") \
        .select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 4, percent: int = 85,
                   group_points: int = GROUP_POINTS) -> DataFrame:
    """``key``, n_shingles and component_id for every row of ``docs``: the size
    of its n-gram set and the smallest key it is linked to, directly or over
    others.  Sets are linked if the intersection is ``percent`` of the union."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketches = saved(_sketch(rows, n, percent), "sketches")
    sets = saved(sketches.where("size > 0").groupBy("set").agg(F.min("id").alias("id"), F.first("size").alias("size"),
                                                              F.first("point").alias("point"), F.first("cells").alias("cells")), "sets")
    every = sets.select("set", F.explode("cells").alias("cell"))
    shared = every.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    cells = saved(every.join(shared.hint("rebalance"), "cell"), "cells")
    wanted = saved(sets.join(broadcast_if_small(cells.select("set").distinct(), MOST_BROADCAST), "set", "left_semi").drop("cells"), "points")
    points = wanted.select("set", "size", "point")
    # rows that share an id may have other texts, so a text is taken by its set
    picked = rows.join(broadcast_if_small(wanted.select("id").distinct(), MOST_BROADCAST), "id", "left_semi")
    texts = saved(_named(picked, n).join(wanted.select("set"), "set", "left_semi").groupBy("set").agg(F.first("text").alias("text")), "texts")

    links = saved(_verified(_central_candidates(cells, points, percent, group_points), texts, n, percent), "links")
    parts = connected_components(links).withColumnRenamed("node", "set")
    split = saved(cells.select("cell", "set").join(parts, "set", "left").select("cell", "set", F.coalesce("root", "set").alias("part")), "parts")
    links = links.unionByName(_verified(_other_candidates(split, points, percent, group_points), texts, n, percent))

    roots = saved(connected_components(links).withColumnRenamed("node", "set"), "roots")
    placed = sketches.select("id", "size", "set").join(roots.hint("rebalance"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = placed.where("size > 0").groupBy("root").agg(F.min("id").alias("least"))
    return placed.join(least.hint("rebalance"), "root", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of every group of linked documents, the one with
    the smallest ``key``, and all rows without words that differ."""
    name = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), name.alias("name"))
    linked = link_documents(docs.select(name.alias("name"), F.col(text).alias("text")), "name", "text", n, percent)
    first = linked.where("component_id = name").select("name").distinct()
    copy = F.row_number().over(Window.partitionBy("name").orderBy(F.xxhash64("row")))
    return rows.join(first, "name").withColumn("copy", copy).where("copy = 1").select("row.*")


def _named(rows: DataFrame, n: int) -> DataFrame:
    """set and text of rows (id, text)."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), _WORDS):
                names = [int(mix(np.array([s.sum(dtype=np.uint64) + np.uint64(len(s))]))[0].view(np.int64)) if len(s) else 0 for s in _sets(block, n)]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), batch.column(1).slice(block.first, block.rows())], ["set", "text"])

    return rows.mapInArrow(name, "set long, text string")
