import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerflow.llm import packing, tokenfile
from ledgerflow.llm.tokens import WordEncoder, default_tokenizer

# Invented rows: odd white space, signs, scripts, repeats, nothing, and one long text.
TEXTS = ["", None, " a  b ", "a \n b\n\n c\t\t d ", "don't stop. Größe, été!\nNext line", "x" * 5000, "日本語 テキスト 12 34",
         "same text", "same text", "<|endoftext|> is text here", "word " * 3000, " ", "\n"]


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(default_tokenizer())
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


def docs(spark, texts=TEXTS):
    rows = [(7 * i % 101, t, "clash", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, start double").repartition(3)


@settings(max_examples=400, deadline=None)
@given(text=st.lists(st.sampled_from([*"ab  \n\t'.,!-1é日 ĠZ<|>_", "<|endoftext|>"]), max_size=30).map("".join))
def test_parts_give_the_ids_of_the_whole_text(text):
    encoder = _encoder()
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def _encoder(cache=[]):
    if not cache:
        cache.append(WordEncoder(default_tokenizer(), max_words=50))
    return cache[0]


def test_best_fit_plan_equals_placing_piece_by_piece():
    rng = np.random.default_rng(3)
    for capacity in (1, 7, 64):
        counts = {s: int(rng.integers(0, 40)) for s in range(1, capacity + 1)}
        room = []
        for size in sorted(counts, reverse=True):
            for _ in range(counts[size]):
                fits = [(r, i) for i, r in enumerate(room) if r >= size]
                if fits:
                    room[min(fits)[1]] -= size
                else:
                    room.append(capacity - size)
        filled = {}
        plan = packing.best_fit_plan(counts, capacity)
        for size, n in counts.items():
            own = plan[plan[:, 0] == size]
            for k in range(n):
                _, rank, first, each, offset = own[np.searchsorted(own[:, 1], k, side="right") - 1]
                nth = k - rank
                filled.setdefault(int(first + nth // each), []).append((int(offset + nth % each * size), size))
        assert len(filled) == len(room)
        assert sorted(capacity - sum(s for _, s in p) for p in filled.values()) == sorted(room)
        for placed in filled.values():
            ends = np.cumsum([s for _, s in sorted(placed)])
            assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_packed_pieces_hold_every_token_once(spark, library):
    rows = packing.pack(docs(spark), capacity=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(TEXTS):
        ids = [*library(text), 2]
        own = sorted(by_doc[7 * i % 101], key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert all(r.length == 64 for r in own[1:])
    for own in by_sequence.values():
        ends = np.cumsum([r.length for r in sorted(own, key=lambda r: r.offset)])
        assert sorted(r.offset for r in own) == [0, *ends[:-1]] and ends[-1] <= 64


def test_packing_and_storing_nothing(spark, tmp_path):
    assert packing.pack(docs(spark, [])).count() == 0
    tokenfile.write_token_file(docs(spark, []), f"{tmp_path}/file")
    assert tokenfile.read_token_file(spark, f"{tmp_path}/file").count() == 0


def test_token_file_round_trip(spark, library, tmp_path):
    tokenfile.write_token_file(docs(spark), f"{tmp_path}/file")
    rows = sorted(tokenfile.read_token_file(spark, f"{tmp_path}/file").collect(), key=lambda r: r.doc_id)
    start = 0
    for r, i in zip(rows, sorted(range(len(TEXTS)), key=lambda i: 7 * i % 101), strict=True):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.doc_id, r.start, ids) == (7 * i % 101, start, [*library(TEXTS[i]), 0])
        start += len(ids)


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, 1, 1, 2, 4, 8, 16, 32, 64, 128, 0, 3])
    for limit in (4, 5, 12):
        lengths = tokenfile.code_lengths(counts, limit)
        assert lengths.max() <= limit and (lengths > 0).tolist() == (counts > 0).tolist()
        assert sum(2.0 ** -lengths[counts > 0].astype(float)) == 1
    codes = tokenfile.canonical_codes(lengths)
    words = [f"{c:b}".zfill(n) for c, n in zip(codes, lengths) if n]
    assert not any(a != b and b.startswith(a) for a in words for b in words)


def test_checksums_match_zlib(spark, library):
    for r in packing.digest(packing.pack(docs(spark, ["abc def"]))).collect():
        assert r.ids_crc32 == zlib.crc32(np.array([*library("abc def"), 2], "<u4").tobytes())
