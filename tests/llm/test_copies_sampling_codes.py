"""Exact copies, sampling towards a target and vector codes against brute force,
on small rows with NULLs, ties, repeated rows and columns with clashing names."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from gridlake.llm import exact_copies, target_sampling, vector_codes

DOCS = "doc_id long, text string, kept string, score double, id int, digest string, weight string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "k", 1.0, 5, "d", "w") for i, t in texts], DOCS)


def test_copies_match_brute_force(spark):
    rng = random.Random(8)
    long_start = "x" * 300
    texts = [*(f"{long_start} {rng.randint(0, 4)} {'ab'[i % 2]}" for i in range(60)), "a b", "a b", "a \t\r\nb", " a b", "", None, " ", "\n", "b a",
             "word " * 50000, "word  " * 50000]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = _docs(spark, [*rows, rows[2], rows[2], (None, "a b"), (None, "of its own"), (None, "of its own")]).repartition(5)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    of = {i: g for g in groups.values() for i in g if i is not None}
    found = exact_copies.find_copies(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is not None:
            assert (r.keep_id, r.group_size) == (min(i for i in of[r.doc_id] if i is not None), len(of[r.doc_id]))
    assert sum(r.kept for r in found) == len(groups)
    stay = exact_copies.drop_copies(docs)
    assert stay.columns == docs.columns and stay.count() == len(groups)
    assert {r.doc_id for r in stay.collect()} == {min((i for i in g if i is not None), default=None) for g in groups.values()}


def test_no_copies_in_an_empty_table(spark):
    assert exact_copies.find_copies(_docs(spark, [])).count() == 0
    assert exact_copies.drop_copies(_docs(spark, [])).count() == 0


def test_full_hashes_are_kept_for_shared_groups(spark, monkeypatch):
    """With few numbers for the groups many unique texts are hashed too; the result stays."""
    docs = _docs(spark, [(i, f"text {i % 70}") for i in range(100)])
    every = lambda: sorted(map(tuple, exact_copies.find_copies(docs).collect()))
    many = every()
    monkeypatch.setattr(exact_copies, "SLOTS", 3)
    assert every() == many and sum(kept for *_, kept in many) == 70


def _features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [*words, *(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))], len(words)


def test_sampling_matches_brute_force(spark):
    rng = random.Random(4)
    near, far = [f"gas{i}" for i in range(40)], [f"École{i}" for i in range(400)]
    texts = [" ".join(rng.choices(near if i % 5 == 0 else far, k=rng.randint(1, 70))) for i in range(300)]
    texts += [None, "", "...", "one", "A-b_c\x00d\x7fe 9", "\n".join(rng.choices(far, k=300000))]
    target = [" ".join(rng.choices(near, k=50)) for _ in range(20)] + [None, ""]
    docs = _docs(spark, enumerate(texts)).repartition(4)
    found = {r.doc_id: r for r in target_sampling.draw_like(docs, spark.createDataFrame(list(enumerate(target)), "item_id long, text string")).collect()}

    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    features = {i: _features(t) for i, t in enumerate(texts)}
    s, t = Counter(bucket(f) for fs, _ in features.values() for f in fs), Counter(bucket(f) for x in target for f in _features(x)[0])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    scores = {}
    for i, (fs, _) in features.items():
        weight = sum(gain(bucket(f)) for f in fs) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (found[i].n_features, found[i].weight, found[i].score) == (len(fs), weight, scores[i])
    able = sorted((i for i, (_, n) in features.items() if n >= 20), key=lambda i: (-scores[i], i))
    assert {i: r.rank for i, r in found.items() if r.rank} == {i: k + 1 for k, i in enumerate(able[: len(able) // 4])}
    assert sum(i % 5 == 0 for i in able[: len(able) // 4]) > len(able) // 6


def test_sampling_of_empty_tables_and_ties(spark):
    target = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert target_sampling.draw_like(_docs(spark, []), target).count() == 0
    repeated = _docs(spark, [(3, "word " * 30)] * 40 + [(None, "word " * 30)] * 40)
    ranks = [r.rank for r in target_sampling.draw_like(repeated, target.where("item_id > 1")).collect() if r.rank]
    assert len(repeated.collect()) == 80 and sorted(ranks) == list(range(1, 21))


def _codes(numbers, parts, entries, rounds):
    """(codes, errors, codebooks) by comparing every part with every entry."""
    x = numbers.reshape(len(numbers), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        apart = ((x.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        if last:
            return codes.T, apart.min(axis=2).sum(axis=0), books
        for part in range(parts):
            for entry in set(codes[part].tolist()):
                books[part, entry] = np.floor_divide(x[codes[part] == entry, part].sum(axis=0), (codes[part] == entry).sum())


def test_codes_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 0.2, (12, 16))
    vectors = np.concatenate([centres[rng.integers(0, 12, 500)] + rng.normal(0, 0.03, (500, 16)), np.repeat(centres[:1], 200, axis=0), rng.normal(0, 900, (20, 16))])
    rows = [(i, v.tolist(), "l") for i, v in enumerate(vectors)]
    odd = [(-5, None, None), (-4, [None] * 16, "l"), (-3, [math.inf] * 16, "l"), (-2, [math.nan] * 16, "l"), (900, [0.5], None), (901, [], None)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, row string").repartition(3)
    coded, books = vector_codes.encode_vectors(table, keep=("vec_id", "row"), entries=32, rounds=3)
    found = {r.vec_id: r for r in coded.collect()}
    padded = np.concatenate([vectors, [[0.5, *[0.0] * 15], [0.0] * 16]])
    codes, errors, expected = _codes(np.floor(padded * 1024).astype(np.int64), 4, 32, 3)
    assert len(found) == len(padded) and np.array_equal(books, expected)
    for i, key in enumerate([*range(len(vectors)), 900, 901]):
        assert (found[key].codes, found[key].error) == (codes[i].tolist(), errors[i])


def test_codes_of_few_vectors(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0, 3.0]), (1, [0.0, 0.0, 5.0]), (1, [0.0, 0.0, 5.0])], "vec_id long, embedding array<double>")
    coded, books = vector_codes.encode_vectors(table)
    assert books.shape == (4, 3, 1)
    assert {(r.vec_id, tuple(r.codes), r.error) for r in coded.collect()} == {(1, (0, 0, 0, 0), 0), (2, (2, 2, 2, 0), 0)}
    assert vector_codes.encode_vectors(table.where("vec_id > 5"))[0].count() == 0


def test_remembered_cells_change_nothing():
    rng = np.random.default_rng(5)
    entries, x = rng.integers(-300, 300, (64, 8)), rng.integers(-400, 400, (9000, 8))
    x[::3] = x[0]
    apart = ((x[:, None] - entries) ** 2).sum(axis=2)
    for cell in (1, 32, 5000):
        find = vector_codes._NearestEntry(entries, cell)
        for _ in range(2):
            nearest, distance = find(x)
            assert np.array_equal(nearest, apart.argmin(axis=1)) and np.array_equal(distance, apart.min(axis=1))
