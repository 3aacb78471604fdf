"""Drawing documents that resemble a target collection.

Both collections are described by hashed counts of words and word pairs.  A
feature's gain is the logarithm of how much more frequent its bucket is in the
target; a document's weight is the mean gain of its features.  Documents are
drawn without replacement: each weight gets Gumbel noise that depends on the
document's key alone, and the highest scores are drawn, so reruns agree.

Features are counted by batch: the texts are joined with a separator, one
regular expression pass finds all words with their places, the texts' offsets
tell which document a word is in, and pairs that reach from one document into
the next are masked before counting.

Weights, noise and scores are thousandths, rounded down.  NULL and empty texts
have no features and weight 0.  Equal scores go by the smaller key; of rows with
equal keys and scores either may come first.  An empty target only favours rare
features; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.tables import saved
from gridlake.llm.words import text_blocks

BUCKETS = 10000
SHARE = 25
LEAST_WORDS = 20

# A-Z as a-z; every other ASCII character that is no letter or digit as a blank
_READ = np.array([c + 32 if chr(c).isupper() and c < 128 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)
_SEPARATOR = 10
_WORD = re.compile(rb"([^ \n]+)")


def _crc_steps() -> np.ndarray:
    """The CRC-32 table for one more byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_CRC_STEPS = _crc_steps()


def _features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Document (by number) and bucket of every word and word pair of a batch."""
    joined = np.insert(_READ[data], offsets[1:-1], _SEPARATOR).tobytes()
    pieces = _WORD.split(joined)  # what lies between words and the words, by turns
    words = pieces[1::2]
    starts = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))[:-1:2]
    document = np.searchsorted(offsets[1:-1] + np.arange(1, len(offsets) - 1), starts, side="right")
    single = np.fromiter(map(crc32, words), np.uint32, len(words))
    inverted = ~single[:-1]
    with_blank = ~(_CRC_STEPS[(inverted ^ np.uint32(32)) & np.uint32(255)] ^ (inverted >> np.uint32(8)))
    pair = np.fromiter(map(crc32, words[1:], with_blank.tolist()), np.uint32, len(with_blank))
    within = document[1:] == document[:-1]
    return np.concatenate([document, document[1:][within]]), np.concatenate([single, pair[within]]) % np.uint32(buckets)


def count_features(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                total += np.bincount(_features(data, offsets, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more frequent each bucket is in the target: thousandths of the
    natural logarithm, with one more feature assumed in every bucket."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def weigh(docs: DataFrame, gain: np.ndarray, text: str = "text", keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """``row`` (the columns ``keep``) of every row of ``docs``, n_features and weight."""
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for first, data, offsets in text_blocks(batch.column(1)):
                document, bucket = _features(data, offsets, len(gain))
                rows_here = slice(first, first + len(offsets) - 1)
                n[rows_here] = np.bincount(document, minlength=len(offsets) - 1)
                total[rows_here] = np.bincount(document, gain[bucket], len(offsets) - 1)  # whole numbers, exact below 2**53
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(total // np.maximum(n, 1))], ["row", "n_features", "weight"])

    return rows.mapInArrow(apply, rows.select("row").schema.add("n_features", "long").add("weight", "long"))


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise from a hash of the key."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def draw_like(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text", share: int = SHARE,
              least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = 7, keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with n_features, weight, score and
    rank.  ``share`` percent of the documents with ``least_words`` or
    more are drawn and ranked from 1; the rank of all others is NULL."""
    gain = gains(count_features(docs, text, buckets), count_features(target, target_text, buckets))
    weighed = weigh(docs, gain, text, (F.col(key).alias("id"), F.struct(*keep).alias("kept")))
    scored = saved(weighed.select("row.*", "n_features", "weight", (F.col("weight") + _noise(F.col("row.id"), seed)).alias("score")), "sample-scores")
    # n words make 2n - 1 features; scores are whole thousandths in a range that does not depend on the corpus size
    long_enough = F.col("n_features") >= 2 * least_words - 1
    sizes = sorted(scored.where(long_enough).groupBy("score").count().collect(), reverse=True)
    drawn = sum(r["count"] for r in sizes) * share // 100
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    levels = [(r["score"], n) for r, n in zip(sizes, before, strict=False) if n < drawn]
    levels = F.broadcast(scored.sparkSession.createDataFrame(levels, "score long, before long"))
    ranked = scored.where(long_enough).join(levels, "score").withColumn(
        "rank", F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last())))
    rest = scored.where(~long_enough).unionByName(scored.where(long_enough).join(levels, "score", "left_anti"))
    every = ranked.drop("before").unionByName(rest.withColumn("rank", F.lit(None).cast("long")))
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return every.select("kept.*", "n_features", "weight", "score", rank)
