"""Removing repeated passages, against a walk over every string of 100 bytes."""

import numpy as np
import pytest

from ledgerflow.llm import suffixes

RNG = np.random.default_rng(3)


def letters(n):
    return "".join(RNG.choice(list("abcdefg hij"), n))


def kept_by_brute_force(texts):
    """What stays of each text, taken in order."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        out.append(bytes(b for b, g in zip(data, gone) if not g))
    return out


def cut(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, lead string, start int").repartition(3)
    return suffixes.without_repeated_passages(docs).collect()


def check(spark, texts):
    got = {r.doc_id: r for r in cut(spark, list(enumerate(texts)))}
    assert [got[i].kept for i in range(len(texts))] == kept_by_brute_force(texts)
    for i, text in enumerate(texts):
        data, spans = (text or "").encode(), got[i].spans
        assert got[i].n_bytes == len(data)
        assert got[i].kept == b"".join(data[a:b] for a, b in zip([0, *(s.end for s in spans)], [*(s.start for s in spans), len(data)]))
        assert all(a.end < b.start for a, b in zip(spans, spans[1:]))


@pytest.fixture
def texts():
    passage, other, copy = letters(500), letters(130), letters(700)
    return [
        None, "", "short", "x" * 99, "x" * 100, "x" * 1200, "ab" * 400, copy, copy, "ä漢" * 150,
        letters(50) + passage, letters(80) + passage[:99] + letters(60), passage[100:201], passage[100:200], letters(30) + passage[100:200],
        other + letters(40) + other + letters(5) + other[:100], passage[200:] + other, copy[:350] + "!" + copy[350:], copy[40:], letters(5000),
        *(letters(20) + other + letters(20) for _ in range(30)),
    ]


def test_matches_brute_force(spark, texts):
    check(spark, texts)


def test_matches_brute_force_across_ranges(spark, texts, monkeypatch):
    monkeypatch.setattr(suffixes, "RANGE_ROWS", 40)
    check(spark, texts)


def test_a_passage_between_two_pieces_of_a_long_text(spark):
    long = letters(1_200_000)
    check(spark, [long, long[1_048_000:1_049_500], long[1_048_500:1_048_620] + letters(9)])


def test_repeated_and_missing_ids(spark):
    one, two = letters(300), letters(300)
    got = cut(spark, [(1, one), (1, one), (2, two), (2, one), (None, two), (None, None)])
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, 0), (0, 0), (1, 300), (1, 300), (2, 0), (2, 300)]


def test_empty_table(spark):
    assert cut(spark, []) == []
