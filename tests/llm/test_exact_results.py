"""Corpus operators against plain versions of what they compute."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gridlake.llm import license_rules, mixing, ngram_model, personal_data, url_reputation

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_every_licence_needs_all_its_sentences(spark):
    texts, expected = [], []
    for licence, rule in license_rules.RULES:
        sentences = [license_rules.SENTENCES[name] for name in rule]
        for left_out in [None, *range(len(sentences))]:
            kept = [s.replace(" of ", "\n of ", 1) if i == 0 else f"{i}. {s}" for i, s in enumerate(sentences) if i != left_out]
            texts.append("Some code.\n\n" + "\n\n".join(kept) + "\n\nMore code.")
            expected.append((licence, left_out is None))
    found = license_rules.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        licence, whole = expected[r.doc_id]
        assert (r.licenses == [licence]) if whole else (licence not in r.licenses), (licence, r)
    assert {"BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "LGPL-2.1-or-later", "AGPL-3.0-or-later", "MPL-2.0", "EPL-2.0"} <= {x for x, _ in expected}


def test_domains_under_country_suffixes(spark):
    hosts = {"shop.example.com.ar": ("example.com.ar", "com.ar"), "a.b.example.co.uk": ("example.co.uk", "co.uk"), "www.example.org": ("example.org", "org"),
             "me.pages.test": ("me.pages.test", "pages.test"), "x.example.de": ("example.de", "de"), "localhost": ("localhost", "localhost"), "": ("", "")}
    domain, suffix = url_reputation.registered_domain(F.col("host"), {"pages.test"})
    rows = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", domain.alias("domain"), suffix.alias("suffix")).collect()
    assert {r.host: (r.domain, r.suffix) for r in rows} == hosts


def test_reputation_shrinks_level_by_level(spark):
    rng = random.Random(5)
    hosts = [(f"h{i}.d{i % 7}.{'ab'[i % 2]}x", n, sum(rng.random() < (0.9 if i % 7 else 0.2) for _ in range(n))) for i in range(60) for n in [rng.randrange(12)]]
    found = {r.host: (r.share_good, r.bound) for r in url_reputation.host_reputation(spark.createDataFrame(hosts, "host string, pages long, good long")).collect()}
    cut = {"suffix": lambda h: h.split(".")[2], "domain": lambda h: h.split(".", 1)[1], "host": lambda h: h}
    pages, good = sum(n for _, n, _ in hosts), sum(g for *_, g in hosts)
    prior = lambda h: (good + 1) / (pages + 2)
    for level in ("suffix", "domain", "host"):
        groups = defaultdict(lambda: [0, 0, 0.0])
        for h, n, g in hosts:
            group = groups[cut[level](h)]
            group[0], group[1], group[2] = group[0] + n, group[1] + g, prior(h)
        more = sum((g - n * p) ** 2 / (p * (1 - p)) - n for n, g, p in groups.values())
        pairs = sum(n * (n - 1) for n, _, _ in groups.values())
        weight = 1 / min(max(more / pairs, 0.001), 0.5) - 1 if pairs else 9
        shares = {k: (g + weight * p) / (n + weight) for k, (n, g, p) in groups.items()}
        prior = lambda h, shares=shares, key=cut[level]: shares[key(h)]
    for h, n, _ in hosts:
        share = shares[h]
        assert found[h] == pytest.approx((share, min(1.0, share + 2 * math.sqrt(share * (1 - share) / (n + weight + 1)))))


def test_cards_and_phones_match_patterns():
    rng = random.Random(3)
    # made-up runs of digits that resemble cards and telephone numbers
    parts = [*"0123456789", " ", "-", "+", "(", ")", ".", "a", "4111 1111 1111 1111", "+49 30 1234", "5500-0000-0000-0004"]

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    hits = Counter()
    for _ in range(30000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 24)))
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        card = [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
        phone = [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
        assert [s for s in personal_data.find_spans(text) if s[0] in ("card", "phone")] == card + phone
        hits.update(kind for kind, *_ in card + phone)
    assert min(hits["card"], hits["phone"]) > 300


def test_scores_follow_from_quantised_counts(spark):
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(20000)]
    texts = [" ".join(words[i * 50 : (i + 1) * 50]) for i in range(400)]
    found = {r.doc_id: r for r in ngram_model.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") % 4 == 0).collect()}
    single, pairs, starts = Counter(), Counter(), 0
    tokens = {i: [*WORD.findall(t), None] for i, t in enumerate(texts)}
    for i, own in tokens.items():
        if i % 4:
            single.update(own)
            pairs.update(zip(["<start>", *own[:-1]], own, strict=True))
            starts += 1
    stored = lambda c: 0.0 if not c else 1.0 if c == 1 else 1.4 * 2 ** (c.bit_length() - 1)
    norm, weight, close = single.total() + len(single) + 1, ngram_model.PAIR_WEIGHT, 0
    for i, own in tokens.items():
        score = 0.0
        for before, word in zip(["<start>", *own[:-1]], own, strict=True):
            context = stored(starts if before == "<start>" else single[before])
            both = min(stored(pairs[before, word]), context)
            score += math.log10(weight * both / max(context, 1) + (1 - weight) * (stored(single[word]) + 1) / norm)
        close += abs(found[i].score - score) < 1e-6  # a filter now and then says one level too high
        assert found[i].score == pytest.approx(score, rel=0.05)
    assert close > 0.7 * len(texts)


def _targets(sizes: dict) -> dict:
    """Targets by source: weights 5, 2, 1 in turn, filled up evenly until twice a source's size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if target[s] + share * weight[s] >= 2 * sizes[s]}
        if not full:
            return {s: target[s] + (share * weight[s] if s in open_ else 0) for s in names}
        for s in full:
            left -= 2 * sizes[s] - target[s]
            target[s] = 2.0 * sizes[s]
        open_ -= full
    return target


def test_mix_targets(spark):
    rng = random.Random(9)
    sources = [None, "b", "B", "é", "a", "zz", ""]
    rows = [(i, " ".join("w" * rng.randint(1, 9) for _ in range(rng.choice([0, 5, 60]))), sources[min(int(rng.expovariate(0.6)), 6)]) for i in range(500)]
    sizes = Counter({s: 0 for _, _, s in rows})
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text))
    expected = _targets(sizes)
    for r in mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source], rel=1e-9)
