"""Turns a folder's documents into a training corpus, stage by stage.

Each stage takes the session, the documents that the previous stage kept and
the folder of tables, and returns documents.  ``run`` writes what a stage
returns and reads it back for the next one, so a lost executor never costs
more than the current stage.  An empty table of documents gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.contamination import drop_contaminated
from gridlake.llm.language import keep_known_languages, train_on
from gridlake.llm.mixing import mix_documents
from gridlake.llm.personal_data import mask_personal_data
from gridlake.llm.similar_documents import keep_one_of_each
from gridlake.llm.tables import only_for_now
from gridlake.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in none of the labelled languages."""
    return keep_known_languages(docs, train_on(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near copies: 80% of the five-word
    shingles in common."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts and counts their characters again."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    return mix_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each),
    ("benchmark", without_benchmark),
    ("personal data", masked),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus of the folder's documents.  Only the result stays on
    disk; what led to it is removed as soon as it has been used."""
    with only_for_now(spark) as keep:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            with only_for_now(spark) as pass_on:
                docs = pass_on(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
        return keep(STAGES[-1][1](spark, docs, sf_dir), "corpus")
