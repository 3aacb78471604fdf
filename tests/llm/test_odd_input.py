"""Corpus operators on empty tables, very long texts, repeated rows and extra
columns whose names clash with their own."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridlake.llm import contamination, language, license_rules, nearest_vectors, ngram_model, personal_data, repeated_passages, url_reputation
from gridlake.llm.similar_documents import keep_one_of_each

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, row string, kept string, id int, size int"
BENCH = "item_id long, text string"


def _table(spark, texts, langs=("en",)):
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "s", len(t or ""), 1.0, "r", "k", 5, 6) for i, t in texts], DOCS)


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_empty_tables_give_empty_results(spark):
    docs, bench = _table(spark, []), spark.createDataFrame([], BENCH)
    model = language.train_on(docs)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages, outcomes = spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "page_id long, good boolean")
    for result in (url_reputation.judge_urls(pages, outcomes, {"org/": "allow"}), nearest_vectors.search(vectors, F.lit(True)),
                   license_rules.scan_licenses(docs), personal_data.scan_personal_data(docs), personal_data.mask_personal_data(docs),
                   ngram_model.score_texts(docs, F.lit(False)), repeated_passages.drop_repeats(docs), contamination.find_contamination(docs, bench),
                   language.identify_languages(docs, model), language.keep_known_languages(docs, model), keep_one_of_each(docs)):
        assert result.count() == 0


def test_texts_without_any_label_are_undetermined_and_stay(spark):
    docs = _table(spark, [(0, "some words"), (1, "12"), (2, None)]).withColumn("lang", F.lit(None).cast("string"))
    model = language.train_on(docs)
    assert {(r.doc_id, r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()} == {(i, "und", 0.0) for i in range(3)}
    assert [r.doc_id for r in language.keep_known_languages(docs, model).collect()] == [0]


def test_long_texts_and_repeated_rows(spark):
    mit = license_rules.SENTENCES["mit-notice"]
    rows = [(0, f"{_words(1, 200000)}\n{mit}"), *[(1, f"{_words(2, 50)}. {mit}")] * 3]
    docs = _table(spark, rows)
    assert Counter((r.doc_id, *r.licenses) for r in license_rules.scan_licenses(docs).collect()) == {(0, "MIT"): 1, (1, "MIT"): 3}
    found = language.identify_languages(docs, language.train_on(docs)).collect()
    assert Counter((r.doc_id, r.lang_pred) for r in found) == {(0, "en"): 1, (1, "en"): 3}


def test_repeated_vectors_and_pages(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)], "r") for i in range(5)] * 2, "vec_id long, vector array<double>, rank string")
    found = nearest_vectors.search(vectors, F.col("vec_id") == 0, vector="vector").orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(i + 1, i + 1, 1.0) for i in range(4)]
    pages = spark.createDataFrame([(1, "http://a.test/x", "v", "h")] * 3, "page_id long, url string, verdict string, host string")
    judged = url_reputation.judge_urls(pages, pages.select("page_id", F.lit(True).alias("good")), {})
    assert [(r.host, r.verdict) for r in judged.collect()] == [("a.test", "allow")] * 3


def test_common_passages_are_spread_over_tasks(spark):
    """A tenth of all windows are equal: no partition of the windows is much larger than the others."""
    common = _words(3, 60)
    docs = _table(spark, [(i, f"{_words(i + 10, 200)} {common} {_words(i + 9000, 150)}") for i in range(600)]).repartition(4)
    found = repeated_passages.drop_repeats(docs)
    for r in found.collect():  # a word beside the passage may agree by chance
        assert len(r.passages) == (r.doc_id > 0) and r.n_removed in ((60, 61, 62) if r.doc_id else (0,))

    texts = pa.array([r.text for r in docs.collect()])
    block = next(repeated_passages.word_blocks(texts, repeated_passages._WORDS))
    hashes, bounds = block.ngrams(20)
    rows = np.repeat(range(block.rows()), np.diff(bounds))
    batch = repeated_passages._occurrences(pa.record_batch([pa.array(range(len(texts)))], ["id"]), rows, np.arange(len(rows)), hashes,
                                           np.arange(len(texts)))
    waiting = [h for h, place in zip(batch["hash"].to_pylist(), batch["place"].to_pylist(), strict=True) if not place & repeated_passages._LATER]
    assert len(waiting) == len(set(waiting)) < 0.95 * batch.num_rows


@pytest.fixture()
def folder(spark, scratch):
    def write(docs, bench=()):
        docs.write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(list(bench), BENCH).write.parquet(f"{scratch}/benchmark.parquet")
        return scratch

    return write


def test_pipeline_of_an_empty_table(spark, folder):
    docs = _table(spark, [])
    corpus = corpus_pipeline.run(spark, folder(docs))
    assert corpus.columns == docs.columns and corpus.count() == 0


def test_pipeline_of_odd_rows_leaves_only_its_result(spark, folder):
    texts = [_words(i, 80) for i in range(40)]
    bench = [(1, " ".join(texts[7].split()[10:40])), (2, None)]
    rows = [*enumerate(texts), (50, texts[3]), (51, None), (52, ""), (3, texts[3]), (53, _words(99, 100000)), (54, f"{_words(70, 50)} write to a.b@example.org")]
    docs = _table(spark, rows)
    root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).parent
    tables = lambda: {p for p in root.rglob("*/gridlake/*") if p.is_dir()} | {p for p in root.glob("gridlake/*") if p.is_dir()}
    before = tables()
    corpus = corpus_pipeline.run(spark, folder(docs, bench))
    assert len(tables() - before) <= 1
    found = corpus.collect()
    ids = {r.doc_id for r in found}
    assert corpus.columns == docs.columns and not ids & {7, 50, 51, 52} and ids <= set(range(40)) | {53, 54} and ids
    assert all("@" not in r.text for r in found)


def test_items_with_ids_of_any_kind(spark):
    docs = _table(spark, [(0, _words(1, 40))])
    items = spark.createDataFrame([("7.50", _words(1, 40))], "id string, text string").select(F.col("id").cast("decimal(5,2)").alias("item_id"), "text")
    assert [float(r.item_id) for r in contamination.find_contamination(docs, items).collect()] == [7.5]
