"""Exact copies of texts, found by progressive refinement.

Texts are equal if they agree after every run of ASCII blanks is read as one
space.  Candidates are narrowed down step by step: rows are grouped by length,
groups of equal length by a hash of their first ``START`` characters, and only
what still shares its group is hashed in full.  Of equal texts, the row with the
smallest key stays.

Texts never leave the task that reads them; the shuffles carry lengths and
hashes.  Shared groups are sent to all tasks as at most ``SLOTS`` numbers,
whatever the size of the corpus.  Several groups may share a number, which costs
some texts a full hash more and changes no result.

NULL texts count as empty.  Of repeated rows with equal key and text one stays.
Rows without a key come last in their group.  An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.tables import saved

START = 256
SLOTS = 1 << 20


def normalised(text: str | Column) -> Column:
    """The text with every run of ASCII blanks as one space; NULL as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _marked(docs: DataFrame, key: str, text: str, keep: list[str | Column]) -> DataFrame:
    """``row`` (the columns ``keep``), keep_id, group_size and kept."""
    normal = normalised(F.col(text))
    group = [F.octet_length(normal).alias("length"), F.xxhash64(F.substring(normal, 1, START)).alias("start")]
    slot = F.pmod(F.xxhash64("length", "start"), F.lit(SLOTS)).alias("slot")
    shared = docs.select(*group).groupBy("length", "start").count().where("count > 1").select(slot).distinct()
    read = docs.select(F.struct(*keep).alias("row"), F.col(key).alias("id"), normal.alias("normal"), *group).select("*", slot)
    digest = F.when(F.col("found"), F.sha2("normal", 256)).alias("digest")
    rows = saved(read.join(F.broadcast(shared.withColumn("found", F.lit(True))), "slot", "left")
                 .select("row", "id", digest, F.monotonically_increasing_id().alias("place")), "copies")
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "place")).alias("first")
    groups = rows.where("digest is not null").groupBy("digest").agg(first, F.count("*").alias("group_size"))
    together = rows.join(groups.hint("rebalance"), "digest").select(
        "row", F.col("first.id").alias("keep_id"), "group_size", (F.col("place") == F.col("first.place")).alias("kept"))
    alone = rows.where("digest is null").select("row", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                                F.lit(True).alias("kept"))
    return together.unionByName(alone)


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with keep_id (the key of the
    row that stays for its text), group_size and kept."""
    return _marked(docs, key, text, list(keep)).select("row.*", "keep_id", "group_size", "kept")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return _marked(docs, key, text, [F.col(f"`{c}`") for c in docs.columns]).where("kept").select("row.*")
