"""Phrases of a language, against a plain count of every run of words."""

import re
from collections import Counter, defaultdict

import numpy as np

from ledgerflow.llm import phrases

RNG = np.random.default_rng(11)
WORDS = ["".join(RNG.choice(list("abcé漢"), 3)) for _ in range(12)]


def by_brute_force(rows, least, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        for p in frequent:
            inside = [q for q in frequent if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * f[q] >= 80 * f[p] for q in inside):
                continue
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return out


def check(spark, rows, least=30, top=40):
    docs = spark.createDataFrame([(i, lang, text, 1, "x") for i, (lang, text) in enumerate(rows)],
                                 "doc_id long, lang string, text string, f int, phrase string").repartition(3)
    got = phrases.collocations(docs, least, top).collect()
    want = by_brute_force(rows, least, top)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    return want


def prose(n):
    return "".join(w + s for w, s in zip(RNG.choice(WORDS, n, p=np.arange(1, 13) / 78), RNG.choice([" ", "  ", "\t", ", ", "\n", " | "], n, p=[.7, .1, .05, .05, .05, .05])))


def texts():
    rows = [(lang, prose(int(RNG.integers(0, 300)))) for lang in ["en", "de", None] for _ in range(30)]
    return [*rows, rows[0], rows[0], ("en", None), ("en", ""), ("fr", "one"), (None, " . "), ("en", "New York City of " * 40), ("en", "X" * 500)]


def test_matches_brute_force(spark):
    assert check(spark, texts())


def test_small_portions_and_summaries_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PORTION_TEXT", 2000)
    monkeypatch.setattr(phrases, "PARTITION_RUNS", 3000)
    monkeypatch.setattr(phrases, "SHRINKAGE", 1)
    assert check(spark, texts(), least=25)


def test_portions_write_each_frequent_run_once(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PORTION_TEXT", 2000)
    docs = spark.createDataFrame([(i, "en", "one two three. " * 20) for i in range(50)], "doc_id long, lang string, text string")
    rows = [r for r in phrases.frequent_runs(docs).collect() if r.phrase]
    assert sorted((r.phrase, r.f) for r in rows) == [(p, 1000) for p in ("one", "one two", "one two three", "three", "two", "two three")]


def test_summary_keeps_what_is_frequent():
    stream = np.random.default_rng(1).zipf(1.3, 20_000).astype(np.uint32)
    summary = phrases.Summary(len(stream) // 50 + 1)
    for i in range(0, len(stream), 700):
        summary.merge(*np.unique(stream[i:i + 700], return_counts=True))
        assert len(summary.hashes) <= summary.room
    assert {h for h, n in Counter(stream.tolist()).items() if n >= 50} <= set(summary.may_reach(50).tolist())


def test_empty_table(spark):
    assert check(spark, []) == set()
