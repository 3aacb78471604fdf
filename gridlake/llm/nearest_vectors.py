"""Approximate nearest neighbours by multiprobe p-stable hashing.

Nearness is the largest inner product.  Vectors are scaled by the longest one
and given one more component that brings each to length 1; queries are scaled
to length 1 alone.  Then the nearest by distance is the one with the largest
inner product, and p-stable hashing applies: a table hashes a vector by
``floor((a . x + b) / width)`` for several random directions ``a``, and equal
codes make a bucket.  Larger tables get more directions, so buckets stay small
up to about a million of them.

A query visits buckets in the order of their estimated success: the chance that
a near vector hashes there, for each vector that it would be compared with.  How
alike near vectors are, and how far down that order to go, is measured: the
``SAMPLE`` queries with the smallest hashes are compared with all vectors, and
visits go on until ``RECALL`` of their neighbours are reached.  A query always
visits the bucket of its own vector, and goes on until it has enough candidates.
The candidates of all tables are merged and ranked by the exact inner product
of the original vectors, in double precision; ties go to the smaller id.

Where near vectors are hardly more alike than others, most buckets have to be
visited; where they are clearly alike, few.

All vectors are indexed.  Neighbouring buckets are put together to groups of
about ``GROUP_VALUES`` components for a task; larger buckets are dealt out to
several groups, each of which every visiting query searches, so neither a
frequent vector nor a dense region ends up in one task.

Vectors that are NULL, all zero, or hold NULL or non-finite components take no
part.  Shorter vectors count as filled up with zeros.  A query is not compared
with rows of its own id; of several rows with equal ids the nearest one counts.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.tables import saved
from gridlake.llm.words import distinct

TABLES = 2
SAMPLE = 64
RECALL = 0.95
BUCKET_ROWS = 64
GROUP_VALUES = 1 << 20

_WIDTH = 2.0
_CELLS = 4  # codes -2 .. 1, the outer ones open to infinity
_MOST_DIRECTIONS = 14
_CHUNK = 1 << 22

_normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / 2**0.5)), otypes=[float])


class _Buckets:
    """The non-empty buckets of one table: codes in ascending order, with the
    number of vectors in each and the groups that hold them."""

    def __init__(self, directions: np.ndarray, offset: np.ndarray, longest: float):
        self.directions, self.offset, self.longest = directions, offset, longest
        self.place = _CELLS ** np.arange(len(offset), dtype=np.int64)[::-1]

    def code(self, x: np.ndarray) -> np.ndarray:
        """Bucket codes of vectors as they are indexed."""
        x = x / self.longest
        x = np.hstack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1, keepdims=True)))])
        cells = np.floor((x @ self.directions + self.offset) / _WIDTH).astype(np.int64) + _CELLS // 2
        return np.clip(cells, 0, _CELLS - 1) @ self.place

    def fill(self, codes: np.ndarray, counts: np.ndarray, group_rows: int, first_group: int) -> int:
        """Takes the buckets' sizes and deals them to groups; returns the next free group."""
        self.codes, self.counts = codes, counts
        self.cells = codes[:, None] // self.place % _CELLS
        several = -(-counts // group_rows)
        small = np.where(several > 1, 0, counts)
        # a bucket of several groups starts a new one, and so does the bucket after it
        alone = np.cumsum((several > 1) | np.concatenate([[False], several[:-1] > 1]))
        run = alone * (int(small.sum()) // group_rows + 2) + np.cumsum(small) // group_rows
        new = np.concatenate([[True], run[1:] != run[:-1]])
        size = np.where(new, several, 0)
        self.groups, self.several = first_group + np.cumsum(size) - size[np.flatnonzero(new)][np.cumsum(new) - 1], several
        return first_group + int(size.sum())

    def success(self, q: np.ndarray, likeness: float, of: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Logarithm of each bucket's estimated success for each query (query, bucket)."""
        q = q / np.linalg.norm(q, axis=1, keepdims=True)
        edges = (np.arange(1, _CELLS) - _CELLS // 2) * _WIDTH
        centre = likeness * (q @ self.directions[:-1]) + self.offset
        below = _normal((edges - centre[:, :, None]) / (1 - likeness**2) ** 0.5)
        chance = np.log(np.diff(np.pad(below, ((0, 0), (0, 0), (1, 1)), constant_values=((0, 0), (0, 0), (0, 1))), axis=2) + 1e-30)
        cells = self.cells[of]
        return sum(chance[:, j][:, cells[:, j]] for j in range(len(self.offset))) - np.log(self.counts[of])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of lists as rows of ``size`` numbers, short ones filled up with zeros."""
    lengths, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return values.astype(float).reshape(-1, size)
    full = np.zeros((len(column), size))
    full[np.arange(size) < lengths[:, None]] = values
    return full


def _merge(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` nearest different vectors of every query in (query, id, score)."""
    query, near, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort([near, -score, query])
    query, near, score = query[order], near[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (near[1:] != near[:-1]) | (score[1:] != score[:-1])
    query, near, score = query[new], near[new], score[new]
    top = np.arange(len(query)) - np.searchsorted(query, query) < most
    return query[top], near[top], score[top]


def _nearest(q: np.ndarray, own: np.ndarray, ids: np.ndarray, x: np.ndarray, blocks: Iterator[tuple[slice, np.ndarray]],
             most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of the ``most`` nearest vectors to each query
    in the ``blocks``: rows of ``x``, and the queries compared with them.

    Matrix products choose who may be near; final scores add up every vector in
    the same order, so that equal vectors tie."""
    bound = np.full(len(q), -np.inf)
    waiting, kept = 0, [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]

    def best() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, at, rough = (np.concatenate(c) for c in zip(*kept, strict=True))
        order = np.lexsort([-rough, row])
        row, at, rough = row[order], at[order], rough[order]
        last = np.searchsorted(row, np.arange(len(q))) + most - 1
        full = (last < len(row)) & (row[np.minimum(last, len(row) - 1)] == np.arange(len(q))) if len(row) else np.zeros(len(q), bool)
        tolerance = 1e-9 * np.maximum(1.0, np.abs(rough[last[full]]))
        bound[full] = np.maximum(bound[full], rough[last[full]] - tolerance)
        near = rough >= bound[row]
        return row[near], at[near], rough[near]

    for rows, asking in blocks:
        rough = q[asking] @ x[rows].T
        row, at = np.nonzero((rough >= bound[asking, None]) & (ids[rows] != own[asking, None]))
        kept.append((asking[row], at + rows.start, rough[row, at]))
        waiting += len(row)
        if waiting > 128 * len(q):
            kept = [best()]
            waiting = 0
    row, at, _ = best()
    score = np.concatenate([np.zeros(0), *((x[at[a : a + 65536]] * q[row[a : a + 65536]]).sum(axis=1) for a in range(0, len(row), 65536))])
    return own[row], ids[at], score


def search(vectors: DataFrame, is_query: Column, most: int = 20, key: str = "vec_id", vector: str = "embedding",
           tables: int = TABLES, recall: float = RECALL, seed: int = 11) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``most`` nearest rows of
    ``vectors`` to each row where ``is_query``."""
    v = F.col("vector")
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    kind = "array<float>" if "float" in dict(vectors.dtypes)[vector] else "array<double>"
    usable = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("asks")).where(v.isNotNull() & F.coalesce(whole, F.lit(False)) & F.col("id").isNotNull())
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    n, size, longest = usable.agg(F.count("*"), F.max(F.size(v)), F.max(norm)).first()
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    directions = int(np.clip(round(log2(n / BUCKET_ROWS + 1) / 1.25), 1, _MOST_DIRECTIONS))
    rng = np.random.default_rng(seed)
    index = [_Buckets(rng.normal(size=(size + 1, directions)), rng.uniform(0, _WIDTH, directions) - _WIDTH / 2, longest) for _ in range(tables)]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = np.stack([table.code(_matrix(batch.column(1), size)) for table in index], axis=1)
                lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, tables, dtype=np.int32), codes.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "vector", "asks", "codes"])

    indexed = saved(usable.mapInArrow(code, f"id long, vector {kind}, asks boolean, codes array<long>"), "vector-index")
    member = indexed.select("id", "vector", F.posexplode("codes").alias("table", "code"))
    sizes = member.groupBy("table", "code").count().toArrow().sort_by([("table", "ascending"), ("code", "ascending")])
    groups = 0
    for i, table in enumerate(index):
        mine = sizes.filter(pa.compute.equal(sizes["table"], i))
        groups = table.fill(mine["code"].to_numpy(), mine["count"].to_numpy(), max(GROUP_VALUES // size, 256), groups)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    likeness, least = _measured(indexed, index, size, longest, most, recall, order)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends every query to the groups of the buckets that it visits."""
        for batch in batches:
            x = _matrix(batch.column(1), size) if batch.num_rows else np.zeros((0, size))
            step = max(1, _CHUNK // max(len(t.codes) for t in index))
            for a in range(0, len(x), step):
                q = x[a : a + step]
                for table in index:
                    success = table.success(q, likeness)
                    limit = np.full(len(q), least)
                    for i in np.flatnonzero((success >= least) @ table.counts <= most):
                        ranked = np.argsort(-success[i])
                        enough = np.searchsorted(np.cumsum(table.counts[ranked]), most + 1)
                        limit[i] = success[i, ranked[min(enough, len(ranked) - 1)]]
                    limit -= 1e-6  # the groups work the estimates out again
                    row, bucket = np.nonzero((success >= limit[:, None]) | (table.codes == table.code(q)[:, None]))
                    several = table.several[bucket]
                    row, group = np.repeat(row, several), np.repeat(table.groups[bucket] - np.cumsum(several) + several, several) + np.arange(several.sum())
                    row, group = np.divmod(distinct(row * groups + group), groups)
                    at = pa.array(a + row)
                    yield pa.RecordBatch.from_arrays([pa.array(group), pa.nulls(len(row), pa.int64()), batch.column(0).take(at), batch.column(1).take(at),
                                                      pa.array(limit[row])], ["group", "code", "id", "vector", "limit"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finds the group of every vector; rows of a large bucket are spread evenly over its groups."""
        for batch in batches:
            number, codes, dealt = (batch.column(i).to_numpy() for i in (2, 3, 4))
            group = np.zeros(len(codes), np.int64)
            for i, table in enumerate(index):
                mine = number == i
                bucket = np.searchsorted(table.codes, codes[mine])
                group[mine] = table.groups[bucket] + dealt[mine] % table.several[bucket]
            yield pa.RecordBatch.from_arrays([pa.array(group), batch.column(3), batch.column(0), batch.column(1), pa.nulls(len(group), pa.float64())],
                                             ["group", "code", "id", "vector", "limit"])

    starts = np.array([table.groups[0] for table in index])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by group, its vectors by bucket and before the queries that
        visit it.  What a task finds in its groups is merged before it is sent on."""
        group, members, ready, found, waiting = None, [], None, [], 0
        names = ["query_id", "vec_id", "score"]
        for batch in batches:
            numbers, asks = batch.column(0).to_numpy(), np.asarray(batch.column(1).is_null())
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(numbers)], strict=True):
                if a == b:
                    continue
                rows = batch.slice(a, b - a)
                if numbers[a] != group:
                    group, members, ready = numbers[a], [], None
                x, ids = _matrix(rows.column(3), size), rows.column(2).to_numpy()
                if not asks[a]:
                    members.append((rows.column(1).to_numpy(), ids, x))
                    continue
                table = index[int(np.searchsorted(starts, group, side="right")) - 1]
                if ready is None:
                    codes, *rest = (np.concatenate(c) for c in zip(*members, strict=True))
                    different, first = np.unique(codes, return_index=True)
                    ready = np.searchsorted(table.codes, different), [*first, len(codes)], *rest
                buckets, bounds, known, vectors_here = ready
                for at in range(0, b - a, 1024):
                    q, own = x[at : at + 1024], ids[at : at + 1024]
                    visits = (table.success(q, likeness, buckets) >= rows.column(4).to_numpy()[at : at + 1024, None]) \
                        | (table.codes[buckets] == table.code(q)[:, None])
                    blocks = ((slice(bounds[i], bounds[i + 1]), np.flatnonzero(visits[:, i])) for i in range(len(buckets)))
                    found.append(_nearest(q, own, known, vectors_here, blocks, most))
                    waiting += len(found[-1][0])
                    if waiting > _CHUNK // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _merge(found, most)], names)
                        found, waiting = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _merge(found, most)], names)

    dealt = f"group long, code long, id long, vector {kind}, limit double"
    members = member.withColumn("hash", F.abs(F.xxhash64("id", "vector") % (1 << 40))).mapInArrow(deal, dealt)
    queries = indexed.where("asks").select("id", "vector").mapInArrow(visit, dealt)
    near = members.unionByName(queries).repartition(groups, "group").sortWithinPartitions("group", F.col("code").asc_nulls_last()).mapInArrow(
        compare, "query_id long, vec_id long, score double")
    # a vector found in several tables has the same score, and so the same rank, each time
    best = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def _measured(indexed: DataFrame, index: list[_Buckets], size: int, longest: float, most: int, recall: float, order: Window) -> tuple[float, float]:
    """How alike a query and its neighbours are (their median inner product at
    length 1), and the least success of a bucket that has to be visited, from a
    few queries compared with all vectors."""
    sample = indexed.where("asks").orderBy(F.xxhash64("id", "vector"), "id").limit(SAMPLE).select("id", "vector").toArrow().combine_chunks()
    if not sample.num_rows:
        return 0.5, 0.0
    q, own = _matrix(sample["vector"].combine_chunks(), size), sample["id"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = np.where(batch.column(0).to_numpy() == own[:, None], -np.inf, q @ _matrix(batch.column(1), size).T)
                top = np.argsort(-score, axis=1)[:, :most]
                row = np.repeat(np.arange(len(q)), top.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(row), *(c.take(pa.array(top.ravel())) for c in batch.columns), pa.array(score[row, top.ravel()])],
                                                 ["query_id", "vec_id", "codes", "score"][:1] + ["vec_id", "vector", "codes", "score"])

    schema = f"query_id long, vec_id long, vector {dict(indexed.dtypes)['vector']}, codes array<long>, score double"
    near = indexed.select("id", "vector", "codes").mapInArrow(compare, schema).where("score > double('-inf')").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "codes", "score").toArrow()
    if not near.num_rows:
        return 0.5, 0.0
    row = near["query_id"].to_numpy()
    likeness = float(np.clip(np.median(near["score"].to_numpy() / longest / np.linalg.norm(q, axis=1)[row]), 0.05, 0.98))
    codes = near["codes"].combine_chunks().flatten().to_numpy().reshape(-1, len(index))
    reached = np.full(len(row), -np.inf)
    for i, table in enumerate(index):
        bucket, one = np.unique(np.searchsorted(table.codes, codes[:, i]), return_inverse=True)
        reached = np.maximum(reached, table.success(q, likeness, bucket)[row, one])
    return likeness, float(np.quantile(reached, 1 - recall))
