"""Corpus operators against brute-force versions, on small rows that hold NULLs,
empty and long texts, repeated rows and columns with clashing names."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.llm import contamination, language, license_rules, mixing, nearest_vectors, ngram_model, personal_data
from gridlake.llm import repeated_passages, similar_documents, url_reputation

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score double, kept string, row string, hash long"


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(400)]
    base = [rng.choices(words, k=rng.randint(30, 120)) for _ in range(40)]
    near = [[*b[:10], "changed", *b[11:]] for b in base[:15]]
    shared = [[*base[20][:25], *b] for b in base[25:32]]
    return [" ".join(t) for t in (*base, *near, *shared)] + [None, "", " \n\t ", "one", "one", "ONE two", base[0][0] * 20000,
                                                             " ".join(rng.choices(words, k=20000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xy"[i % 2], None if i % 7 == 0 else f"s{i % 3}", 1.0, "k", "r", 5) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[3], rows[3], rows[-8]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _distinct(docs):
    return sorted({(r.doc_id, r.text) for r in docs.collect()}, key=lambda r: r[0])


def test_repeated_passages_match_brute_force(docs, empty):
    seen, expected = set(), {}
    for key, text in _distinct(docs):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for p in range(len(words) - 19):
            window = tuple(words[p : p + 20])
            if window in seen:
                gone[p : p + 20] = [True] * 20
            seen.add(window)
        expected[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    found = repeated_passages.drop_repeats(docs).collect()
    assert len(found) == docs.count()
    assert all((r.n_words, r.n_removed, r.kept) == expected[r.doc_id] for r in found)
    assert sum(n for _, n, _ in expected.values()) > 100
    assert repeated_passages.drop_repeats(empty).count() == 0


def test_similar_documents_match_brute_force(docs, empty):
    sets = {}
    for key, text in _distinct(docs):
        words = WORD.findall((text or "").lower())
        sets[key] = {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[k]] == root[k] for k in root):
            break
    expected = Counter((r.doc_id, len(sets[r.doc_id]), root[r.doc_id]) for r in docs.collect())
    for group_points in (1024, 2):
        found = similar_documents.link_documents(docs, group_points=group_points).collect()
        assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert any(root[k] != k for k in root)
    assert similar_documents.link_documents(empty).count() == 0
    kept = similar_documents.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.select("doc_id").distinct().count() == kept.count() < docs.count()


def test_large_group_of_near_copies_is_dealt_out(spark):
    rng = random.Random(6)
    original = [f"w{i}" for i in range(300)]
    copies = [[f"new{k}" if i in places else w for i, w in enumerate(original)] for k in range(150) for places in [rng.sample(range(300), 4)]]
    other = [[f"v{i}" for i in range(k, 300)] for k in range(5)]
    rows = [(i, " ".join(t)) for i, t in enumerate([*copies, original, *other])]
    found = similar_documents.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), group_points=20).collect()
    assert Counter(r.component_id for r in found) == {0: 151, 151: 5}


def test_base_scores_match_counts(docs):
    held = F.col("doc_id") % 5 == 1
    rows = [(r.doc_id, [*WORD.findall((r.text or "").lower()), None]) for r in docs.collect()]
    counts = Counter(w for key, words in rows if key % 5 != 1 for w in words)
    total, size = sum(counts.values()), len(counts)
    expected = {k: (len(w), sum(counts[x] > 0 for x in w), sum(math.log10((counts[x] + 1) / (total + size + 1)) for x in w)) for k, w in rows}
    for head in (1 << 21, 10):
        for r in ngram_model.score_texts(docs, held, head_words=head).collect():
            assert (r.n_tokens, r.n_known, r.train_tokens) == (*expected[r.doc_id][:2], total)
            assert r.base_score == pytest.approx(expected[r.doc_id][2], rel=1e-9)
            assert r.score < 0


def test_count_filter_never_underestimates():
    hashes = np.random.default_rng(0).integers(0, 1 << 63, 5000, dtype=np.uint64)
    bits = np.zeros(ngram_model._SEGMENT_BITS * 2, bool)
    for h in ngram_model._places(hashes, 1):
        bits[ngram_model._segment(hashes, 2) * ngram_model._SEGMENT_BITS + h] = True
    kept = ngram_model.CountFilter(np.packbits(bits, bitorder="little"), 2)
    assert (kept.levels(hashes) >= 1).all()
    assert (kept.levels(hashes + np.uint64(1)) == 0).mean() > 0.95


def test_filter_in_sections_scores_like_a_whole_one(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, " ".join(str(rng.randrange(600)) for _ in range(1500)) if i % 50 else None) for i in range(800)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    scores = lambda: {r.doc_id: r.asDict() for r in ngram_model.score_texts(texts, F.col("doc_id") % 5 == 1).collect()}
    whole = scores()
    monkeypatch.setattr(ngram_model, "MOST_BITS", 1 << 22)
    cut = scores()
    assert len(whole) == 800 and cut.keys() == whole.keys()
    assert all(cut[key] == pytest.approx(row, rel=1e-9) for key, row in whole.items())


def test_pair_seen_once_raises_the_score(spark):
    texts = spark.createDataFrame([(0, "one red fox ran"), (1, "red fox"), (2, "fox red")], "doc_id long, text string")
    found = {r.doc_id: r for r in ngram_model.score_texts(texts, F.col("doc_id") > 0).collect()}
    assert found[1].base_score == pytest.approx(found[2].base_score)
    assert found[1].score > found[2].score + 0.1


def test_personal_data_matches_patterns(docs):
    rng = random.Random(1)
    # made-up fragments that resemble personal data
    parts = ["@", ".", "a", "1", "2", "0", "+", "-", " ", "255", "(", ":", "é", "4111 1111 1111 1111"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        email = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ip = [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
        assert [s for s in personal_data.find_spans(text) if s[0] in ("email", "ip")] == email + ip
    assert personal_data.mask("to a.b@example.org, now") == "to <EMAIL>, now"
    assert personal_data.mask_personal_data(docs).columns == docs.columns
    nothing = hashlib.sha256(b"").hexdigest()
    assert {r.base_sha256 for r in personal_data.scan_personal_data(docs).where("doc_id < 60").collect()} == {nothing}


def test_iban_ends_before_words_in_capitals():
    # a made-up payment line with the usual example number
    for number in ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000"):
        for rest in ("", " BIC COBADEFFXXX", " BIC: X", " AN ACME", ", paid"):
            assert personal_data.mask(f"IBAN: {number}{rest}") == f"IBAN: <IBAN>{rest}"
    assert personal_data.mask("IBAN: DE88 3704 0044 0532 0130 00 BIC") == "IBAN: DE88 3704 0044 0532 0130 00 BIC"


def test_mix_reaches_targets(docs, empty):
    plan = mixing.plan_mix(docs)
    rows = plan.collect()
    assert len(rows) == docs.count() and sorted(map(str, rows)) == sorted(map(str, mixing.plan_mix(docs.repartition(5)).collect()))
    largest = max(r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= largest / 2 + 1
        assert all(0 <= r.copies <= 2 for r in own)
    assert mixing.plan_mix(empty).count() == 0
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_languages_of_invented_texts(spark):
    rng = random.Random(2)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    rows = [(i, say("abcde" if i % 2 else "vwxyz"), "ab" if i % 2 else "vz") for i in range(200)]
    model = language.train_on(spark.createDataFrame(rows[:150], "doc_id long, text string, lang string"))
    odd = [(900, None, "ab"), (901, "", "ab"), (902, "12 34 !", "ab")]
    held = spark.createDataFrame([*rows[150:], *odd], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(held, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[150:])
    assert {(found[i].lang_pred, found[i].score) for i, _, _ in odd} == {("und", 0.0)}
    assert language.keep_known_languages(held, model).count() == 50


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(1500, 16))]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None, *[1.0] * 15]), (2003, [float("nan")] * 16), (2004, [1.0])]
    rows = [*enumerate(vectors), *odd, *((3000 + i, vectors[0]) for i in range(60))]
    found = nearest_vectors.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    ids, x = np.array([*range(1500), *range(3000, 3060)]), np.array([*vectors, *[vectors[0]] * 60])
    hits = 0
    for q in range(0, 1500, 100):
        score = (x * x[q]).sum(axis=1)
        best = [int(i) for i in ids[np.lexsort([ids, -score])] if i != q][:20]
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        hits += len(set(best) & set(own))
        if q == 0:
            assert own == list(range(3000, 3020))
    assert hits >= 0.9 * 15 * 20


def test_url_rules_and_reputation(spark):
    rules = {"org/": "allow", "example.org/es/": "block"}
    urls = ["http://WWW.Example.org/es/1?x", "https://example.org/en", "http://notexample.org", None, "no scheme"]
    bad = [(100 + i, f"http://bad.test/{i}") for i in range(60)]
    good = [(200 + i, f"http://good{i % 9}.test/{i}") for i in range(300)]
    pages = spark.createDataFrame([*enumerate(urls), *bad, *good], "page_id long, url string")
    outcomes = pages.where("page_id >= 100").select("page_id", (F.col("page_id") >= 200).alias("good"))
    found = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(5)] == [
        ("www.example.org", "/es/1", "example.org/es/"), ("example.org", "/en", "org/"), ("notexample.org", "", None), ("", "", None), ("", "", None)]
    assert found[0].verdict == "block" and found[100].verdict == "block" and found[200].verdict == "allow"
    assert len(found) == pages.count()


def test_licences_need_whole_sentences_in_order(spark):
    mit = license_rules.SENTENCES["mit-grant"].replace(" to deal ", "\nto deal ") + "\n\n" + license_rules.SENTENCES["mit-condition"]
    texts = [f"Code.\n{mit}", license_rules.SENTENCES["mit-condition"], "Text. Licensed under CC BY-NC 4.0.", "not licensed under CC BY-NC 4.0 at all", None, ""]
    found = license_rules.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [["MIT"], [], ["CC-BY-NC-4.0"], [], [], []]


def test_contamination_matches_brute_force(spark, docs):
    texts = [t for _, t in _distinct(docs)]
    items = [" ".join(texts[5].split()[3:40]), " ".join(texts[-1].split()[9000:9030]).upper(), "one", None, "nowhere in any of the documents at all"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    words = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    grams = lambda t, n: {tuple(w[i : i + n]) for w in [words(t)] for i in range(len(w) - n + 1)} if n else set()
    size = [min(len(words(item)), 5) for item in items]
    own = [grams(item, n) for item, n in zip(items, size, strict=True)]
    expected = {(k, i) for k, t in _distinct(docs) for i in range(len(items))
                if own[i] and len(own[i] & grams(t, size[i])) >= 0.8 * len(own[i])}
    found = contamination.find_contamination(docs, bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) >= 2
    assert contamination.drop_contaminated(docs, bench).where(F.col("doc_id").isin([k for k, _ in expected])).count() == 0


def test_contamination_by_short_items_and_scripts_without_blanks(spark):
    texts = ["We saw the Blue, whale today", "the whale is blue", "他说：今天天气很好，我们去公园散步吧。然后回家", "今天我们回家", "x 𠀀𠀁 y"]
    items = ["blue whale", "今天天气很好，我们去公园散步", "散步", "𠀁", "...", "。"]
    found = contamination.find_contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                             spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.containment) for r in found.collect()} == {(0, 0, 1.0), (2, 1, 1.0), (2, 2, 1.0), (4, 3, 1.0)}
