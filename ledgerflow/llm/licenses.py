"""License notices in texts, exact and misspelled.

A notice of which at most ``k`` characters differ still has one of ``k + 1``
pieces unchanged. Plain searches for the pieces find the few places worth a
closer look, where a pattern that allows ``k`` errors decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table

#: Phrases looked for word by word, and their labels.
EXACT = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Short notices also found with about one wrong character in ten; digits must be right.
NOTICES = EXACT | {
    "permission is hereby granted free of charge": "mit",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}
#: Bytes between words, and A-Z, which count as a-z.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class Notice:
    """A phrase with the errors it may have, and how to find it."""

    def __init__(self, phrase: str, label: str):
        self.label, self.length, self.errors = label, len(phrase), len(phrase) // 10
        cuts = [i * len(phrase) // (self.errors + 1) for i in range(self.errors + 2)]
        self.pieces = [(phrase[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        self.near = regex.compile(rf"(?b)(?<![^ ])(?:{phrase}){{e<={self.errors}:[a-z ]}}(?![^ ])".encode())

    def search(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and errors of each place in words joined by blanks."""
        done = 0
        places = set()
        for piece, offset in self.pieces:
            at = words.find(piece)
            while at >= 0:
                places.add(max(0, at - offset - self.errors))
                at = words.find(piece, at + 1)
        for start in sorted(places):
            if start + self.errors >= done:
                m = self.near.search(words, max(start, done), start + self.length + 3 * self.errors + 1)
                if m:
                    done = m.end()
                    yield m.start(), done, sum(m.fuzzy_counts)


def word_numbers(words: bytes, starts: Iterable[int]) -> Iterator[int]:
    """How many blanks stand before each of these ascending places."""
    number = last = 0
    for start in starts:
        number += words.count(b" ", last, start)
        last = start
        yield number


def exact_places(words: bytes, phrase: str) -> Iterator[int]:
    """Every word number at which the phrase's words follow one another."""
    padded, wanted = b" " + words + b" ", b" " + phrase.encode() + b" "
    at = padded.find(wanted)
    starts = []
    while at >= 0:
        starts.append(at)
        at = padded.find(wanted, at + 1)
    return word_numbers(padded, starts)


def find_notices(docs: DataFrame) -> DataFrame:
    """License notices of each document: doc_id, n_words and places.

    A place has its label, first word, number of errors, similarity (1: no
    error) and whether it is one of the ``EXACT`` phrases. Only doc_id and text
    are read; each row gives one row. A null or empty text has no words.
    """
    place = pa.struct([("label", pa.string()), ("word", pa.int64()), ("errors", pa.int32()), ("similarity", pa.float64()), ("exact", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = [Notice(p, label) for p, label in NOTICES.items()]
        for batch in batches:
            n_words, found = [], []
            for text in batch.column("text"):
                split = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
                words = b" ".join(split)
                rows = [(label, w, 0, 1.0, True) for p, label in EXACT.items() for w in exact_places(words, p)]
                known = {(r[0], r[1]) for r in rows}
                for notice in notices:
                    near = list(notice.search(words))
                    for word, (_, _, errors) in zip(word_numbers(words, (n[0] for n in near)), near):
                        key = (notice.label, word)
                        if key not in known:
                            rows.append((*key, errors, 1 - errors / notice.length, False))
                n_words.append(len(split))
                found.append([dict(zip(("label", "word", "errors", "similarity", "exact"), r)) for r in rows])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(place))],
                                             ["doc_id", "n_words", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, "
             "places array<struct<label: string, word: long, errors: int, similarity: double, exact: boolean>>")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names, and where."""
    exact = F.filter("places", lambda p: p["exact"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    words = F.transform(exact, lambda p: p["word"])
    return find_notices(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["similarity"])), F.lit(0.0)).alias("score"))
