"""Scoring texts with a bigram model kept in a log-frequency Bloom filter.

Counting: every training text gives its words and one end mark; words and word
pairs are counted over the whole corpus.  The counts go into one bit filter: an
n-gram seen ``c`` times is entered once for each level 1, 2, ... up to
``1 + floor(log2 c)``.  Asking for level 1, 2, ... until the filter says no
gives the level back, now and then one too high, never too low.

The filter takes ``BITS_PER_ENTRY`` bits for each entry, at every size.  Up to
``MOST_BITS`` it is broadcast whole.  A larger one stays on the executors, cut by
hash into parts of half a megabyte.  Texts are then taken in blocks of about
``BLOCK_TEXT`` bytes: the different n-grams of a block are sent to the parts that
know them, and one byte for each comes back to the block's texts.

Scoring: P(w | v) = PAIR_WEIGHT * c(v w) / c(v) + (1 - PAIR_WEIGHT) * P(w)
with P(w) = (c(w) + 1) / (N + V + 1), all counts from the filter.

Next to the model, ``base_score`` is the plain unigram score with exact counts.
Words seen ``HEAD_COUNT`` times or more are broadcast (``HEAD_WORDS`` at most,
else only the more frequent ones); all others are looked up by a join.

A NULL or empty text is just an end mark.  Repeated rows count as often as
they are there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from gridlake.llm.tables import Save, only_for_now, saved
from gridlake.llm.words import Block, alphabet, distinct, mix, word_blocks

BITS_PER_ENTRY = 12
MOST_BITS = 1 << 30
BLOCK_TEXT = 1 << 24
HEAD_WORDS = 1 << 21
HEAD_COUNT = 4
PAIR_WEIGHT = 0.2

_SEGMENT_BITS = 1 << 16
_SEGMENTS_PER_PART = 64
_PARTS_PER_TASK = 8
_LOOKUPS = 1 << 10
_WORDS = alphabet(lower=True)
# the lowest bit of a hash tells words (0) from pairs (1)
_PAIR = np.uint64(1)
_END = np.uint64(0x5851F42D4C957F2C)
_START = np.uint64(0x14057B7EF767814F)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and end marks, of what stands before each, and
    the bounds of each row."""
    words = block.hashes & ~_PAIR
    tokens = np.insert(words, block.bounds[1:], _END)
    bounds = block.bounds + np.arange(len(block.bounds))
    before = np.concatenate([[_START], tokens[:-1]])
    before[bounds[:-1]] = _START
    return tokens, before, bounds


def _pairs(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(before * _FACTOR + tokens) | _PAIR


def _counted(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different hashes and the sums of their counts."""
    h, c = np.concatenate(hashes), np.concatenate(counts)
    order = np.argsort(h)
    h, c = h[order], c[order]
    first = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.zeros(0, int)
    return h[first], (np.add.reduceat(c, first) if len(h) else c)


def _batch(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int64))], ["hash", "count"])


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """hash and count of every word, end mark and pair of words in ``docs``."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(0), _WORDS):
                tokens, before, bounds = _tokens(block)
                for hashes in (tokens, _pairs(tokens, before)):
                    yield _batch(*np.unique(hashes, return_counts=True))
                yield _batch(np.array([_START | _PAIR]), np.array([len(bounds) - 1]))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, waiting, kept = [], [], 0, 1 << 20
        for batch in batches:
            hashes.append(batch.column(0).to_numpy().view(np.uint64))
            counts.append(batch.column(1).to_numpy())
            waiting += batch.num_rows
            if waiting > 2 * kept:
                h, c = _counted(hashes, counts)
                hashes, counts, waiting, kept = [h], [c], len(h), max(kept, len(h))
        if hashes:
            h, c = _counted(hashes, counts)
            for at in range(0, len(h), 1 << 17):
                yield _batch(h[at : at + (1 << 17)], c[at : at + (1 << 17)])

    schema = "hash long, count long"
    return docs.select(text).mapInArrow(local, schema).repartition("hash").mapInArrow(total, schema)


@dataclass(frozen=True)
class CountFilter:
    """Bits of the segments from ``first`` on, of ``segments`` in all; an
    n-gram's bits all lie in one segment."""

    bits: np.ndarray
    segments: int
    first: int = 0

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """The level of each n-gram, 0 for those not in the filter."""
        found = np.zeros(len(hashes), np.int64)
        left, at, level = hashes, np.arange(len(hashes)), 0
        while len(left):
            level += 1
            base = (_segment(left, self.segments) - self.first) * _SEGMENT_BITS
            hit = np.ones(len(left), bool)
            for place in _places(left, level):
                spot = base + place
                hit &= (self.bits[spot >> 3] >> (spot & 7).astype(np.uint8)) & 1 == 1
            left, at = left[hit], at[hit]
            found[at] = level
        return found


_LEVEL_COUNT = np.concatenate([[0.0, 1.0], 1.4 * 2.0 ** np.arange(1, 63)])


def _segment(hashes: np.ndarray, segments: int) -> np.ndarray:
    return ((hashes >> np.uint64(16)) % np.uint64(segments)).astype(np.int64)


def _places(hashes: np.ndarray, level: int | np.ndarray) -> list[np.ndarray]:
    x = mix(hashes + np.asarray(level, np.uint64) * _FACTOR)
    return [((x >> np.uint64(shift)) & np.uint64(_SEGMENT_BITS - 1)).astype(np.int64) for shift in (0, 16, 32, 48)]


def _saved_last(df: DataFrame, name: str, save: Save = saved) -> DataFrame:
    """``df`` saved, where nothing else will run ``df`` again: the disk of its
    shuffles is free once the table is written."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        return save(df, name)
    finally:
        conf.set(key, before)


def _filter_parts(counts: DataFrame, parts: int) -> DataFrame:
    """part and bits of a filter that holds every (hash, count); each part is
    made by one task."""
    segments = parts * _SEGMENTS_PER_PART

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, np.ndarray] = {}
        for batch in batches:
            hashes = batch.column(0).to_numpy().view(np.uint64)
            levels = np.frexp(batch.column(1).to_numpy().astype(float))[1]  # 1 + floor(log2 count)
            part, within = np.divmod(_segment(hashes, segments), _SEGMENTS_PER_PART)
            for p in distinct(part):
                bits = made.setdefault(int(p), np.zeros(_SEGMENT_BITS * _SEGMENTS_PER_PART, bool))
                mine = part == p
                h, base, top = hashes[mine], within[mine] * _SEGMENT_BITS, levels[mine]
                for level in range(1, int(top.max()) + 1):
                    has = top >= level
                    for place in _places(h[has], level):
                        bits[base[has] + place] = True
        for p, bits in made.items():
            yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([np.packbits(bits, bitorder="little").tobytes()])],
                                             ["part", "bits"])

    part = F.floor(F.shiftrightunsigned("hash", 16) % F.lit(segments) / _SEGMENTS_PER_PART)
    return counts.repartition(-(-parts // _PARTS_PER_TASK), part).mapInArrow(enter, "part long, bits binary")


def _collected(made: DataFrame, parts: int) -> CountFilter:
    """The whole filter."""
    size = _SEGMENT_BITS * _SEGMENTS_PER_PART // 8
    whole = np.zeros(parts * size, np.uint8)
    for row in made.collect():
        whole[row["part"] * size : (row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return CountFilter(whole, parts * _SEGMENTS_PER_PART)


@dataclass(frozen=True)
class Answers:
    """The levels found for the different n-grams of a block of texts."""

    hashes: np.ndarray
    found: np.ndarray

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        different, which = np.unique(hashes, return_inverse=True)
        return self.found[np.searchsorted(self.hashes, different)][which]


def _different(texts: list[pa.Array], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of some texts in ascending order, and the order
    that puts them together by the part of the filter that knows them."""
    seen = [np.array([_START | _PAIR])]
    for column in texts:
        for block in word_blocks(column, _WORDS):
            tokens, before, _ = _tokens(block)
            seen += [distinct(tokens), distinct(_pairs(tokens, before))]
    hashes = distinct(np.concatenate(seen))
    part = _part(hashes, parts)
    return hashes, np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return _segment(hashes, parts * _SEGMENTS_PER_PART) // _SEGMENTS_PER_PART


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """The rows of each value of the first column; equal values come together."""
    last, rows = None, []
    for batch in batches:
        numbers = batch.column(0).to_numpy()
        cuts = np.flatnonzero(numbers[1:] != numbers[:-1]) + 1
        for a, b in zip([0, *cuts], [*cuts, len(numbers)], strict=True):
            if a < b and rows and numbers[a] != last:
                yield last, rows
                rows = []
            if a < b:
                last = int(numbers[a])
                rows.append(batch.slice(a, b - a))
    if rows:
        yield last, rows


def _by_block(rows: DataFrame, *then: str) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block", *then)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each run ``bounds[i]:bounds[i + 1]`` of ``values``."""
    ends = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _answers(texts: DataFrame, made: DataFrame, parts: int) -> DataFrame:
    """For every block of ``texts`` (block, text), the levels of its different
    n-grams in pieces: block, place and levels."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in _blocks(batches):
            hashes, order = _different([r.column(1) for r in rows], parts)
            hashes = hashes[order]
            part = _part(hashes, parts)
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            bounds = np.unique(np.concatenate([starts, np.arange(0, len(part), _LOOKUPS), [len(part)]]))
            for a in range(0, len(bounds) - 1, 1024):
                cut = bounds[a : a + 1025]
                yield pa.RecordBatch.from_arrays([
                    pa.array(part[cut[:-1]]), pa.nulls(len(cut) - 1, pa.binary()), pa.array(np.full(len(cut) - 1, number)), pa.array(cut[:-1]),
                    _packed(hashes[cut[0] : cut[-1]], cut - cut[0])], ["part", "bits", "block", "place", "hashes"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A part of the filter comes before its questions."""
        known, own = None, -1
        for batch in batches:
            levels: list[bytes] = []
            part, bits, hashes = batch.column(0).to_numpy(), batch.column(1), batch.column(4).to_pylist()
            cuts = np.flatnonzero((part[1:] != part[:-1]) | np.asarray(bits.is_valid())[:-1]) + 1
            for a, b in zip([0, *cuts], [*cuts, len(part)], strict=True):
                if a < b and bits[int(a)].is_valid:
                    data = np.frombuffer(bits[int(a)].as_buffer(), np.uint8).copy()
                    known, own = CountFilter(data, parts * _SEGMENTS_PER_PART, int(part[a]) * _SEGMENTS_PER_PART), part[a]
                elif a < b:
                    wanted = np.frombuffer(b"".join(hashes[a:b]), np.uint64)
                    found = [known.levels(wanted[i : i + (1 << 17)]) if own == part[a] else np.zeros(len(wanted[i : i + (1 << 17)]))
                             for i in range(0, len(wanted), 1 << 17)]
                    answered, at = np.concatenate(found).astype(np.uint8).tobytes(), 0
                    for own_hashes in hashes[a:b]:
                        levels.append(answered[at : at + len(own_hashes) // 8])
                        at += len(own_hashes) // 8
            asked = batch.filter(bits.is_null())
            yield pa.RecordBatch.from_arrays([asked.column(2), asked.column(3), pa.array(levels, pa.binary())], ["block", "place", "levels"])

    asked = _by_block(texts).mapInArrow(ask, "part long, bits binary, block long, place long, hashes binary")
    return made.unionByName(asked, allowMissingColumns=True).repartition("part").sortWithinPartitions(
        "part", F.col("block").asc_nulls_first()).mapInArrow(answer, "block long, place long, levels binary")


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id",
                head_words: int = HEAD_WORDS) -> DataFrame:
    """Learns from the rows of ``docs`` where ``held_out`` is false and scores
    all: ``key``, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score and score (both log10 of a probability)."""
    spark = docs.sparkSession
    held = F.coalesce(held_out, F.lit(False))
    is_word = F.col("hash").bitwiseAND(F.lit(1)) == 0
    with only_for_now(spark) as keep:
        counts = _saved_last(count_ngrams(docs.where(~held), text), "ngram-counts")
        level = F.floor(F.log2("count") + 1e-9) + 1
        stats = counts.groupBy(is_word.alias("word"), level.alias("level")).agg(
            F.count("*").alias("n"), F.sum("count").alias("total")).collect()
        entries = sum(r["n"] * r["level"] for r in stats)
        total, vocabulary = (sum(r[c] for r in stats if r["word"]) for c in ("total", "n"))
        least, room = 2**63, head_words
        for r in sorted((r for r in stats if r["word"]), key=lambda r: -r["level"]):
            room -= r["n"]
            if room < 0:
                break
            least = 2 ** (r["level"] - 1)
        least = max(least, HEAD_COUNT)
        head = counts.where(is_word & (F.col("count") >= float(least))).toArrow()
        order = np.argsort(hashes := head["hash"].to_numpy().view(np.uint64))
        part_bits = _SEGMENT_BITS * _SEGMENTS_PER_PART
        parts = max(1, -(-entries * BITS_PER_ENTRY // part_bits))
        made, whole = _filter_parts(counts, parts), parts * part_bits <= max(MOST_BITS, part_bits)
        filter_ = _collected(made, parts) if whole else None
        if not whole:
            made = _saved_last(made, "ngram-filter", keep)
        words = keep(counts.where(is_word & (F.col("count") < float(least))), "ngram-words")
    shared = spark.sparkContext.broadcast((filter_, hashes[order], head["count"].to_numpy()[order]))
    norm = float(total + vocabulary + 1)

    def scores(kept: pa.Array, texts: pa.Array, known: CountFilter | Answers) -> Iterator[pa.RecordBatch]:
        _, head_hashes, head_counts = shared.value
        for block in word_blocks(texts, _WORDS):
            tokens, before, bounds = _tokens(block)
            starts = bounds[:-1]
            different, which = np.unique(tokens, return_inverse=True)
            at = np.minimum(np.searchsorted(head_hashes, different), max(len(head_hashes) - 1, 0))
            exact = np.where(head_hashes[at] == different, head_counts[at], 0) if len(head_hashes) else np.zeros(len(different), int)
            of_start = _LEVEL_COUNT[known.levels(np.array([_START | _PAIR]))[0]]
            count, pair = _LEVEL_COUNT[known.levels(different)][which], known.levels(_pairs(tokens, before))
            context = np.concatenate([[of_start], count[:-1]])
            context[starts] = of_start
            pair = np.minimum(_LEVEL_COUNT[pair], context)
            chance = PAIR_WEIGHT * pair / np.maximum(context, 1) + (1 - PAIR_WEIGHT) * (count + 1) / norm
            seen = exact[which]
            open_ = seen == 0
            yield pa.RecordBatch.from_arrays([
                kept.slice(block.first, block.rows()),
                pa.array(np.diff(bounds)),
                pa.array(np.add.reduceat((~open_).astype(np.int64), starts)),
                pa.array(np.add.reduceat(np.log10(seen + 1.0), starts)),
                pa.array(np.add.reduceat(np.log10(chance), starts)),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(open_)])[bounds].astype(np.int32)),
                                         pa.array(tokens[open_].view(np.int64))),
            ], ["kept", "n_tokens", "n_known", "base", "score", "rare"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from scores(batch.column(0), batch.column(1), shared.value[0])

    def score_answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block's answers come before its texts."""
        for _, rows in _blocks(batches):
            levels = [x for r in rows for x in r.column(4).drop_null().to_pylist()]
            texts = [r.filter(r.column(4).is_null()) for r in rows]
            hashes, order = _different([r.column(2) for r in texts], parts)
            found = np.empty(len(hashes), np.uint8)
            found[order] = np.frombuffer(b"".join(levels), np.uint8)
            for r in texts:
                yield from scores(r.column(1), r.column(2), Answers(hashes, found))

    rows = docs.select(F.struct(F.col(key).alias("key"), held.alias("held_out")).alias("kept"), F.col(text).alias("text"))
    schema = rows.select("kept").schema.add("n_tokens", "long").add("n_known", "long").add("base", "double") \
        .add("score", "double").add("rare", ArrayType(LongType()))
    if whole:
        scored = rows.mapInArrow(score, schema)
    else:
        size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        blocked = rows.select(F.pmod(F.xxhash64("kept", "text"), F.lit(size // BLOCK_TEXT + 1)).alias("block"), "kept", "text")
        answers = _saved_last(_answers(blocked.select("block", "text"), made, parts), "ngram-answers")
        both = blocked.withColumns({"place": F.lit(-1).cast("long"), "levels": F.lit(None).cast("binary")}).unionByName(answers, allowMissingColumns=True)
        scored = _by_block(both.withColumn("later", F.col("levels").isNull()), "later", "place").drop("later").mapInArrow(score_answered, schema)
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "ngram-scores")
    rare = scored.select("row", F.explode("rare").alias("hash")).join(
        words, "hash").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1.0)).alias("more_base"))
    more = lambda c: F.coalesce(F.col(c), F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("kept.key").alias(key), "kept.held_out", "n_tokens", (F.col("n_known") + more("more")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more("more_base") - F.col("n_tokens") * float(np.log10(norm))).alias("base_score"), "score")
