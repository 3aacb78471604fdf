"""Removing passages that already occurred elsewhere, by seed and extend.

A passage counts as repeated from ``WINDOW`` consecutive words on.  The first
occurrence (smallest document id, then earliest start) stays, words of all
later ones go.

Seeds are winnowed anchors: of the ``WINDOW - ANCHOR + 1`` runs of ``ANCHOR``
words in a window, the one with the smallest hash.  Equal windows have equal
anchors, so only documents that share an anchor can share a passage.  Around
shared anchors the matches are extended to all windows that the anchor stands
for, in both directions; windows that were seen before are merged into maximal
passages, which are what is removed and reported.  All steps are sorts of single
occurrences, never pairs of them.  Of equal occurrences in one block of texts
only the first needs to meet those of other blocks; the others are spread over
all tasks, so a passage found in very many documents does not end up in one.

Texts are compared by their words, unchanged.  NULL and empty texts have no
words.  Rows with equal id and text are one document and get equal results;
rows with equal ids and different texts are different documents.  Nothing is
removed from rows without an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.words import Block, alphabet, word_blocks

WINDOW = 20
ANCHOR = 8

_WORDS = alphabet()
# an occurrence is its word position and these low bits of its text's hash
_TEXT_BITS = 24
_LATER, _SEVERAL = 1 << 61, 1 << 62
_PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _anchors(block: Block, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every window of a block: its first word, and its anchor's first word
    and hash.  Ties go to the anchor that comes first."""
    hashes, bounds = block.ngrams(anchor)
    span = window - anchor + 1
    count = np.maximum(np.diff(bounds) - span + 1, 0)
    if not count.sum():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    before = np.cumsum(count) - count
    at = np.arange(count.sum()) + np.repeat(bounds[:-1] - before, count)
    shift = np.repeat(block.bounds[:-1] - bounds[:-1], count)
    place = at + np.lib.stride_tricks.sliding_window_view(hashes, span).argmin(axis=1)[at]
    return at + shift, place + shift, hashes[place]


def _places(block: Block, words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and occurrence of words given by their position in the block."""
    rows = np.searchsorted(block.bounds, words, side="right") - 1
    return block.first + rows, ((words - block.bounds[rows]) << _TEXT_BITS) | texts[block.first + rows]


def _occurrences(batch: pa.RecordBatch, rows: np.ndarray, places: np.ndarray, hashes: np.ndarray, ranks: np.ndarray) -> pa.RecordBatch:
    """hash, id and place of the occurrences of one block, in the order given.

    Places are marked ``_SEVERAL`` if the block has more than one of a hash, and
    ``_LATER`` if an earlier one is among them.  Later ones get a number of their
    own for a hash, which spreads them over all tasks; numbers in sequence pack
    well.  ``ranks`` order the rows by id."""
    order = np.lexsort([places, ranks[rows], hashes])
    sorted_hashes = hashes[order]
    new = np.flatnonzero(np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]]) if len(rows) else [])
    count = np.diff(np.append(new, len(rows)))
    first, several = np.empty(len(rows), np.int64), np.empty(len(rows), bool)
    first[order], several[order] = order[np.repeat(new, count)], np.repeat(count > 1, count)
    later = (places != places[first]) | (ranks[rows] != ranks[rows[first]])
    own = (hashes.sum(dtype=np.uint64) & np.uint64(0xFFFFFF)) << np.uint64(24) | np.arange(len(rows), dtype=np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(np.where(later, own, hashes).view(np.int64)), batch.column(0).take(pa.array(rows)),
                                       pa.array(places | several * np.int64(_SEVERAL) | later * np.int64(_LATER))], ["hash", "id", "place"])


def _ranks(ids: pa.Array) -> np.ndarray:
    """A number for every row that orders the rows by id, NULL first."""
    return pc.rank(ids, "ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``key``, n_words, n_removed, the ``kept`` words of each text, joined by
    single blanks, and the removed ``passages`` (first word and the one after the
    last, from 0) for every row of ``docs``."""
    low = F.xxhash64(text).bitwiseAND(F.lit((1 << _TEXT_BITS) - 1))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), low.alias("low"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = f"hash long, id {id_type}, place long"

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ranks = batch.column(2).to_numpy(), _ranks(batch.column(0))
            for block in word_blocks(batch.column(1), _WORDS):
                _, at, hashes = _anchors(block, window, anchor)
                at, one = np.unique(at, return_index=True)
                yield _occurrences(batch, *_places(block, at, texts), hashes[one], ranks)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(3).is_valid())
            texts, ranks = batch.column(2).to_numpy(), _ranks(batch.column(0))
            for block in word_blocks(batch.column(1), _WORDS):
                shared = np.zeros(len(block.hashes) + 1, bool)
                for i in range(block.rows()):
                    places = batch.column(3)[block.first + i].values.to_numpy()
                    own = places[places & ((1 << _TEXT_BITS) - 1) == texts[block.first + i]]
                    shared[block.bounds[i] + (own >> _TEXT_BITS)] = True
                start, at, _ = _anchors(block, window, anchor)
                start = start[shared[at]]
                hashes, bounds = block.ngrams(window)
                row = np.searchsorted(block.bounds, start, side="right") - 1
                yield _occurrences(batch, *_places(block, start, texts), hashes[start - block.bounds[row] + bounds[row]], ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept, passages = [], [], [], []
            for value, low_bits, places in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                words = value.as_py().encode().split() if value.is_valid else []
                n_words.append(len(words))
                passages.append([])
                if places.is_valid:
                    places = places.values.to_numpy()
                    starts = places[places & ((1 << _TEXT_BITS) - 1) == low_bits.as_py()] >> _TEXT_BITS
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                    covered = np.cumsum(edges) > 0
                    words = list(compress(words, ~covered[:-1]))
                    ends = np.flatnonzero(np.diff(covered, prepend=False))
                    passages[-1] = [{"start": a, "end": b} for a, b in ends.reshape(-1, 2).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.string()), pa.array(passages, _PASSAGES)],
                                             [key, "n_words", "n_removed", "kept", "passages"])

    def by_document(occurrences: DataFrame) -> DataFrame:
        """The rows with the occurrences found in each; both uses share one
        shuffle of the texts."""
        listed = occurrences.groupBy(F.col("id").alias("of")).agg(F.collect_list("place").alias("places"))
        return rows.repartition("id").join(listed, F.col("id") == F.col("of"), "left").drop("of")

    later, several = (F.col("place").bitwiseAND(F.lit(mark)) != 0 for mark in (_LATER, _SEVERAL))
    place = F.col("place").bitwiseAND(F.lit(_LATER - 1))
    alike = Window.partitionBy("hash")
    anchors = rows.mapInArrow(seeds, found).withColumn("n", F.count("*").over(alike)).where(several | (F.col("n") > 1)).withColumn("place", place)
    # equal rows of a repeated document have equal places and so equal ranks
    seen_before = F.rank().over(alike.orderBy("id", place))
    repeats = by_document(anchors).mapInArrow(extend, found).withColumn("n", seen_before).where(later | (F.col("n") > 1)).withColumn("place", place)
    return by_document(repeats).mapInArrow(cut, f"`{key}` {id_type}, n_words long, n_removed long, kept string, passages array<struct<start: int, end: int>>")
