"""Finding benchmark items inside documents.

A document contains an item if at least ``CONTAINED`` of the item's different
five-word shingles occur in it, wherever they are.  An item of one to four words
is a single shingle of its own length.  Words are compared in lower case and
without punctuation; in scripts without blanks each character is a word.

Search is by MinHash over items partitioned by size.  An item's sketch are its
smallest shingle hashes, one more than it may miss; a document that contains
the item has at least one of them, however long it is, so no match is lost.
Each size partition has its own highest sketch hash and least document size,
and a document's shingles above and below are never looked up.  Candidates are
then verified on all shingles of the item.

Items are held in blocks of at most about ``BLOCK_CHARS`` characters, one pass
over the documents for each.  Items without words match nothing; NULL and empty
texts contain nothing.  Repeated rows are searched row by row.  Empty tables
give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gridlake.llm.tables import saved
from gridlake.llm.words import Block, alphabet, distinct, word_blocks

SHINGLE = 5
CONTAINED = 0.8
BLOCK_CHARS = 1 << 25

_WORDS = alphabet(lower=True, letters_only=True, characters=True)


@dataclass(frozen=True)
class SizePartition:
    """Items of similar size: words in a shingle, sketch hashes in order, the item
    of each, and how many shingles a document needs to contain the smallest one."""

    words: int
    sketch: np.ndarray
    item: np.ndarray
    least: int


@dataclass(frozen=True)
class ItemIndex:
    ids: list
    shingles: list[np.ndarray]
    partitions: list[SizePartition]
    contained: float


def index_items(ids: list, texts: list[str], contained: float = CONTAINED) -> ItemIndex:
    shingles: list[np.ndarray] = []
    words: list[int] = []
    for block in word_blocks(pa.array(texts, pa.string()), _WORDS):
        ngrams = {n: block.ngrams(n) for n in range(1, SHINGLE + 1)}
        for i, n in enumerate(np.clip(np.diff(block.bounds), 1, SHINGLE).tolist()):
            hashes, bounds = ngrams[n]
            shingles.append(distinct(hashes[bounds[i] : bounds[i + 1]]))
            words.append(n)
    by_size: dict[tuple[int, int], list[int]] = {}
    for i, s in enumerate(shingles):
        if len(s):
            by_size.setdefault((words[i], len(s).bit_length()), []).append(i)
    partitions = []
    for (n, _), members in by_size.items():
        sketches = [shingles[i][: len(shingles[i]) - _needed(len(shingles[i]), contained) + 1] for i in members]
        hashes, items = np.concatenate(sketches), np.repeat(members, [len(s) for s in sketches])
        order = np.argsort(hashes, kind="stable")
        least = min(_needed(len(shingles[i]), contained) for i in members)
        partitions.append(SizePartition(n, hashes[order], items[order], least))
    return ItemIndex(ids, shingles, partitions, contained)


def _needed(size: int, contained: float) -> int:
    return int(np.ceil(contained * size - 1e-9))


def _matches(block: Block, index: ItemIndex) -> list[tuple[int, int, float]]:
    """(row in block, item, containment) of all items contained in a block's rows."""
    return [hit for n in sorted({part.words for part in index.partitions}) for hit in _matches_of(block, index, n)]


def _matches_of(block: Block, index: ItemIndex, words: int) -> list[tuple[int, int, float]]:
    """The matches of the items whose shingles have ``words`` words."""
    hashes, bounds = block.ngrams(words)
    size = np.diff(bounds)
    pairs = []
    for part in (p for p in index.partitions if p.words == words):
        low = np.flatnonzero(hashes <= part.sketch[-1])
        low = low[np.repeat(size >= part.least, size)[low]]
        first = np.searchsorted(part.sketch, hashes[low], side="left")
        count = np.searchsorted(part.sketch, hashes[low], side="right") - first
        low, first, count = low[count > 0], first[count > 0], count[count > 0]
        rows = np.searchsorted(bounds, low, side="right") - 1
        for k in range(int(count.max()) if len(count) else 0):
            has = count > k
            pairs.append(np.stack([rows[has], part.item[first[has] + k]], axis=1))
    found, known, own = [], -1, hashes
    for row, item in np.unique(np.concatenate(pairs), axis=0) if pairs else ():
        if row != known:
            known, own = row, distinct(hashes[bounds[row] : bounds[row + 1]])
        wanted = index.shingles[item]
        at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
        hits = int((own[at] == wanted).sum())
        if hits >= _needed(len(wanted), index.contained):
            found.append((int(row), int(item), hits / len(wanted)))
    return found


def item_indexes(items: DataFrame, key: str = "item_id", text: str = "text", contained: float = CONTAINED) -> Iterator[ItemIndex]:
    """The items of a benchmark, indexed in blocks of bounded size."""
    rows = items.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for block in range(blocks):
        found = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        yield index_items([r["id"] for r in found], [r["text"] for r in found], contained)


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                       contained: float = CONTAINED) -> DataFrame:
    """doc_id, item_id and containment of every item contained in a document."""
    id_type = items.schema["item_id"].dataType
    batch_type = to_arrow_type(id_type)
    schema = f"doc_id {docs.schema[key].dataType.simpleString()}, item_id {id_type.simpleString()}, containment double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(items, contained=contained):
        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in word_blocks(batch.column(1), _WORDS):
                    if hits := _matches(block, index):
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array([block.first + row for row, _, _ in hits])),
                            pa.array([index.ids[item] for _, item, _ in hits], batch_type),
                            pa.array([share for _, _, share in hits], pa.float64())], ["doc_id", "item_id", "containment"])

        # saved at once, so the driver holds one block's index at a time
        found = found.unionByName(saved(docs.select(key, text).mapInArrow(search, schema), "contamination"))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", contained: float = CONTAINED) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns."""
    at = docs.columns.index(text)
    for index in item_indexes(items, contained=contained):
        def keep(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for block in word_blocks(batch.column(at), _WORDS):
                    clean[[block.first + row for row, _, _ in _matches(block, index)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
