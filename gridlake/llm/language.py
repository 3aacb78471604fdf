"""Language identification with a small byte-level convolutional network.

The network reads fixed windows of ``WINDOW`` bytes: filters of several widths
slide over the bytes, each filter keeps its highest response in the window
(max pooling), and a softmax layer turns the responses into a probability per
language.  It is trained with NumPy on a bounded, labelled sample.

A text is cut into windows from its first to its last byte.  The windows' log
probabilities are averaged, weighted by their letters, and normalised again:
the largest one names the language and is the score.  A text without letters,
an empty one and NULL are ``und`` with score 0.

Without a single labelled text no language is known: every text is ``und``, and
no text is rejected for its language.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.words import text_blocks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 6
#: Training rows per language at most (about; a hashed sample) and characters read of each.
ROWS_PER_LANGUAGE = 600
SAMPLE_CHARS = 320
UNKNOWN = "und"
#: Texts with a lower score are in no known language, or in several.
LEAST_SCORE = 0.4

_CHUNK = 128
_SPAN = max(WIDTHS)
_codes = np.arange(256)
_ASCII_LETTER = ((_codes | 32) >= 97) & ((_codes | 32) <= 122) & (_codes < 128)
_LETTER = _ASCII_LETTER | (_codes >= 128)
# letters in lower case, everything else in ASCII as a blank
_READ = np.where(_ASCII_LETTER, _codes | 32, np.where(_LETTER, _codes, 32)).astype(np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """``filters`` (offset, byte, filter), a bias per filter, and the softmax layer."""

    languages: tuple[str, ...]
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every row cut into rows of ``WINDOW`` (the last one filled up
    with blanks), and the bounds of each text's windows."""
    lengths = np.diff(offsets)
    bounds = np.concatenate([[0], np.cumsum(-(-lengths // WINDOW))])
    flat = np.full(bounds[-1] * WINDOW, 32, np.uint8)
    flat[np.arange(len(data)) + np.repeat(bounds[:-1] * WINDOW - offsets[:-1], lengths)] = data
    return flat.reshape(-1, WINDOW), bounds


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 10, seed: int = 5, rate: float = 0.01) -> LanguageModel:
    """Fits the network to labelled texts (Adam, cross-entropy)."""
    names = tuple(sorted(set(languages)))
    data = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64)
    x, bounds = _windows(_READ[np.frombuffer(b"".join(data), np.uint8)], offsets)
    y = np.repeat([names.index(v) for v in languages], np.diff(bounds)).astype(int)
    keep = (x != 32).sum(axis=1) >= 16
    x, y = (x[keep], y[keep]) if keep.any() else (x, y)
    rng = np.random.default_rng(seed)
    count = len(WIDTHS) * FILTERS_PER_WIDTH
    used = (np.arange(_SPAN)[:, None] < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[None, :])[:, None, :]
    parameters = [p.astype(np.float32) for p in (rng.normal(0, 0.3, (_SPAN, 256, count)) * used, np.zeros(count),
                                                 rng.normal(0, 0.1, (count, len(names))), np.zeros(len(names)))]
    first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    places = WINDOW - _SPAN + 1
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(order), 64):
            batch, truth = x[order[at : at + 64]].astype(np.int64), y[order[at : at + 64]]
            filters, filter_bias, weights, bias = parameters
            heard = sum(filters[k][batch[:, k : k + places]] for k in range(_SPAN))
            best = heard.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(heard, best[:, None, :], 1)[:, 0] + filter_bias, 0)
            error = _softmax(pooled @ weights + bias)
            error[np.arange(len(truth)), truth] -= 1
            error /= len(truth)
            back = (error @ weights.T) * (pooled > 0)
            by_filter = np.zeros_like(filters)
            for k in range(_SPAN):
                seen = np.take_along_axis(batch, best + k, 1)
                np.add.at(by_filter[k], (seen, np.arange(count)[None, :]), back)
            gradients = [by_filter * used, back.sum(0), pooled.T @ error, error.sum(0)]
            step += 1
            for p, g, m, v in zip(parameters, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(names, *parameters)


class _Reader:
    """Applies a model with responses tabled by pairs of bytes."""

    def __init__(self, model: LanguageModel):
        self.model = model
        f = model.filters
        self.head = (f[0][:, None, :] + f[1][None, :, :]).reshape(1 << 16, -1)
        self.tail = (f[2][:, None, :] + f[3][None, :, :]).reshape(1 << 16, -1)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.model.languages)), np.float32)
        for at in range(0, len(windows), _CHUNK):
            x = windows[at : at + _CHUNK].astype(np.intp)
            pairs = (x[:, :-1] << 8) | x[:, 1:]
            heard = self.head.take(pairs[:, :-2], axis=0)
            heard += self.tail.take(pairs[:, 2:], axis=0)
            pooled = np.maximum(heard.max(axis=1) + self.model.filter_bias, 0)
            out[at : at + _CHUNK] = np.log(_softmax(pooled @ self.model.weights + self.model.bias) + 1e-9)
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for first, data, offsets in text_blocks(texts):
            windows, bounds = _windows(_READ[data], offsets)
            letters = np.concatenate([[0], np.cumsum((windows != 32).sum(axis=1))])
            summed = np.concatenate([np.zeros((1, len(self.model.languages))), np.cumsum(
                self.log_probabilities(windows).astype(float) * np.diff(letters)[:, None], axis=0)])
            total = np.diff(letters[bounds])
            share = _softmax(np.diff(summed[bounds], axis=0) / np.maximum(total, 1)[:, None])
            plain = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])
            plain = np.diff(plain[offsets])
            for i, best in enumerate(share.argmax(axis=1)):
                known = plain[i] or (total[i] and any(c.isalpha() for c in texts[first + i].as_py()))
                names.append(self.model.languages[best] if known else UNKNOWN)
                scores.append(float(share[i, best]) if known else 0.0)
        return names, scores


def train_on(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
             rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Trains on a hashed sample of the labelled rows of ``docs``, about
    ``rows_per_language`` of each language, and ``SAMPLE_CHARS`` characters from
    a hashed place in each.  Only the sample reaches the driver."""
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(key).alias("hash"))
    sizes = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel((), *(np.zeros(0),) * 4)
    share = F.coalesce(*[F.when(F.col("language") == name, rows_per_language / n) for name, n in sizes.items()])
    picked = F.pmod("hash", F.lit(1 << 30)) < share * float(1 << 30)
    start = F.floor(F.pmod(F.shiftright("hash", 30), F.lit(1 << 20)) / float(1 << 20)
                    * F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0))).cast("int") + 1
    rows = labelled.where(picked).select("language", "hash", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("piece")) \
        .orderBy("hash", "language", "piece").limit(2 * rows_per_language * len(sizes)).collect()
    return train([r["piece"] for r in rows], [r["language"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with ``lang_pred`` and ``score``."""
    if not model.languages:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in batches:
            names, scores = reader.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["kept", "lang_pred", "score"])

    schema = rows.select("kept").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema).select("kept.*", "lang_pred", "score")


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` in a language of the model, with all their columns;
    those without letters or with a score below ``least`` go."""
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in batches:
            names, scores = reader.predict(batch.column(at))
            yield batch.filter(pa.array([n != UNKNOWN and s >= least for n, s in zip(names, scores, strict=True)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
