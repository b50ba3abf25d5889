"""Importance resampling, against a plain walk over every feature."""

import hashlib
import math
import re
from zlib import crc32

import numpy as np

from ledgerflow.llm import resampling

RNG = np.random.default_rng(12)
WORDS = ["".join(RNG.choice(list("abcdeé"), 4)) for _ in range(400)]


def prose(n, words=WORDS):
    return " ".join(RNG.choice(words, n))


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [" ".join(p) for p in zip(words, words[1:])]


def by_brute_force(docs, target):
    def totals(texts):
        out = [0] * 10_000
        for text in texts:
            for f in features(text):
                out[crc32(f.encode()) % 10_000] += 1
        return out

    s, t = totals(text for _, text in docs), totals(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    rows = {}
    for doc_id, text in docs:
        found = features(text)
        weight = sum(gains[crc32(f.encode()) % 10_000] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((-r[2], i) for i, r in rows.items() if r[0] >= 39)
    for rank, (_, i) in enumerate(order[:25 * len(order) // 100], 1):
        rows[i][3] = rank
    return rows


def draw(spark, docs, target):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, rank int, buckets string").repartition(3)
    return resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()


def test_matches_brute_force(spark, monkeypatch):
    texts = [None, "", "...", "one", prose(19), prose(20), prose(20).upper(), "a1-b2_c3 漢字 " * 30, prose(3000), *(prose(int(n)) for n in RNG.integers(5, 90, 150))]
    docs = list(enumerate([*texts, texts[-1], texts[-1]]))
    target = [None, prose(40, WORDS[:20]), prose(500, WORDS[:20])]
    want = by_brute_force(docs, target)
    for one_in in (100_000, 200, 1):
        monkeypatch.setattr(resampling, "FREQUENT", one_in)
        got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in draw(spark, docs, target)}
        assert got == want


def test_draws_what_reads_like_the_target(spark):
    docs = [(i, prose(60, WORDS[:50] if i % 4 == 0 else WORDS[50:])) for i in range(400)]
    drawn = [r.doc_id for r in draw(spark, docs, [prose(5000, WORDS[:50])]) if r["rank"]]
    assert len(drawn) == 100
    # By chance it would be 25.
    assert sum(i % 4 == 0 for i in drawn) >= 45


def test_repeated_and_missing_ids(spark):
    same = prose(30)
    got = draw(spark, [(1, same), (1, same), (None, same), (2, same), (3, same)], [same])
    assert sorted(r["rank"] for r in got if r["rank"]) == [1]
    assert [r.score for r in got if r.doc_id is None] == [None]


def test_empty_tables(spark):
    assert draw(spark, [], []) == []
    # One feature among 10,000 buckets, none in the target: 1000 ln(10001 / 20000).
    assert [r.weight for r in draw(spark, [(1, "one")], [])] == [-694]
