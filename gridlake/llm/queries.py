"""The corpus jobs: each takes a session and a folder of Parquet tables and
returns a DataFrame over the whole of its table."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.contamination import find_contamination
from gridlake.llm.exact_copies import find_copies, normalised
from gridlake.llm.language import identify_languages, train_on
from gridlake.llm.license_rules import scan_licenses
from gridlake.llm.mixing import plan_mix
from gridlake.llm.nearest_vectors import search
from gridlake.llm.ngram_model import score_texts
from gridlake.llm.personal_data import scan_personal_data
from gridlake.llm.repeated_passages import drop_repeats
from gridlake.llm.similar_documents import link_documents
from gridlake.llm.tables import saved
from gridlake.llm.target_sampling import draw_like
from gridlake.llm.url_reputation import judge_urls
from gridlake.llm.vector_codes import encode_vectors
from gridlake.sources.tables import read_table

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of a row, 0 .. folds - 1, from the CRC-32 of its key as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page's URL.  A page is labelled good if the
    document of its number is of quality and not toxic."""
    outcomes = read_table(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return judge_urls(read_table(spark, folder, "pages"), outcomes, URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    return search(read_table(spark, folder, "embeddings"), F.pmod(F.col("vec_id"), F.lit(20)) == 0)


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return scan_personal_data(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by the overlap of their four-word shingles."""
    return link_documents(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a bigram model learned from
    six of seven folds."""
    return score_texts(read_table(spark, folder, "documents"), _fold("doc_id", 7) == 2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because they repeat an earlier passage."""
    return drop_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a network trained on three of four folds."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    model = train_on(docs.where(~held_out))
    return identify_languages(docs, model, keep=("doc_id", held_out.alias("held_out")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix at target source weights."""
    return plan_mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte product code for every embedding, with its error alone and
    summed over its label."""
    coded, codebooks = encode_vectors(read_table(spark, folder, "embeddings"), keep=("vec_id", "label"))
    coded = saved(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label.hint("rebalance"), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")))).alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, blanks apart."""
    digest = F.sha2(normalised(F.col("text")), 256).alias("text_sha256")
    return find_copies(read_table(spark, folder, "documents"), keep=("doc_id", digest)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts."""
    return draw_like(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
