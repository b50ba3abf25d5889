"""Personal data in texts: exact patterns, and a character model for what they miss.

The patterns find well-formed e-mail and IP addresses, card and phone numbers.
A bidirectional LSTM with CRF transitions, trained from such spans and from
other spellings of them, adds the ones written differently: ``name (at) host
dot org``, a phone number without its country code, a card number with dots.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tagger import CharTagger
from ledgerflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 3000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What every spelling of personal data has some of.
_SIGN = re.compile(r"[0-9@]|\bdot\b|[\[({]\s?at\s?[\])}]", re.IGNORECASE)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number checks the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches around each @, the only place where one can be."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and then start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _plausible(kind: str, found: str) -> bool:
    """Whether the characters that the model marked can be what it says."""
    digits = _digits(found)
    if kind == "email":
        return len(found) >= 8 and bool(re.search(r"@|\bat\b", found, re.I)) and bool(re.search(r"\.|\bdot\b", found, re.I))
    if kind == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 7 <= len(digits) <= 15


def stretches(text: str, margin: int = 32) -> list[tuple[int, int]]:
    """Parts of a text within ``margin`` characters of a digit, an @ or a spelled-out sign."""
    out: list[tuple[int, int]] = []
    for m in _SIGN.finditer(text):
        a, b = max(0, m.start() - margin), min(len(text), m.end() + margin)
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], b)
        else:
            out.append((a, b))
    return out


def find_spans(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """Spans of each text: the patterns' and, clear of those, the model's."""
    found = [pattern_spans(t) for t in texts]
    parts = [(i, a, b) for i, t in enumerate(texts) for a, b in stretches(t)]
    for (i, offset, _), tags in zip(parts, tagger.tag([texts[i][a:b] for i, a, b in parts])):
        edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
        for a, b in zip(edges, edges[1:]):
            if tags[a]:
                kind, marked = KINDS[tags[a] - 1], texts[i][offset + a:offset + b]
                start = offset + int(a) + len(marked) - len(marked.lstrip())
                end = start + len(marked.strip())
                if _plausible(kind, marked.strip()) and all(end <= s or e <= start for _, s, e in found[i]):
                    found[i].append((kind, start, end))
    return [sorted(f, key=lambda s: (KINDS.index(s[0]), s[1])) for f in found]


def respelled(kind: str, found: str, rng: np.random.Generator) -> str:
    """Another way to write the same piece of personal data."""
    if kind == "email":
        at, dot = [(" at ", " dot "), (" (at) ", " dot "), ("[at]", "."), (" @ ", "."), ("(at)", "(dot)")][rng.integers(5)]
        name, host = found.split("@", 1)
        return name + at + host.replace(".", dot)
    if kind == "phone":
        return re.sub(r"^\+[0-9]+[\x20-]?", ["", "0", "00"][rng.integers(3)], found)
    if kind == "card":
        return [".", " ", "-", "  "][rng.integers(4)].join(re.findall(".{1,4}", _digits(found)))
    return found.replace(".", [" . ", "[.]", "(.)"][rng.integers(3)])


def training_windows(texts: list[str], width: int = 96) -> tuple[list[str], list[np.ndarray]]:
    """Pieces of text with the tag of each character: as found, and respelled."""
    rng, windows, tags = np.random.default_rng(1), [], []
    for text in texts:
        spans = pattern_spans(text)
        for kind, a, b in spans:
            for new in (text[a:b], respelled(kind, text[a:b], rng)):
                lead = int(rng.integers(4, max(5, width - len(new))))
                before, after = text[max(0, a - lead):a], text[b:b + width]
                if any(s < a and e > a - lead or s >= b and s < b + width for _, s, e in spans):
                    before, after = before[-1:], after[:1]
                window = (before + new + after)[:width]
                tag = np.zeros(len(window), np.int64)
                tag[len(before):len(before) + len(new)] = KINDS.index(kind) + 1
                windows.append(window)
                tags.append(tag)
        for a, b in stretches(text, width // 3):
            if all(e <= a or s >= b for _, s, e in spans):
                windows.append(text[a:b][:width])
                tags.append(np.zeros(len(windows[-1]), np.int64))
    return windows, tags


def fit_on(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> CharTagger:
    """Train on at most ``most`` documents with digits or an @, chosen by a hash of their text."""
    rows = (docs.where(F.col("text").rlike("[0-9@]") & (F.length("text") < 20_000)).select("text", F.xxhash64("text").alias("h"))
            .orderBy("h", "text").limit(most).collect())
    return CharTagger.train(*training_windows([r.text for r in rows]), n_tags=len(KINDS) + 1)


def find_personal_data(docs: DataFrame, tagger: CharTagger) -> DataFrame:
    """Spans of personal data in each document: doc_id, base and spans.

    ``base`` has the patterns' spans, ``spans`` also the model's; both are arrays
    of kind, start and end in characters, sorted by kind and start. One row comes
    back for each row given. Only doc_id and text are read; a null text has none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed(spans: list[list[Span]]) -> pa.Array:
            return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans], span)

        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            some = [i for i, t in enumerate(texts) if _SIGN.search(t)]
            base, full = [[] for _ in texts], [[] for _ in texts]
            for i, spans in zip(some, find_spans([texts[i] for i in some], sent.value)):
                base[i], full[i] = pattern_spans(texts[i]), spans
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), listed(base), listed(full)], ["doc_id", "base", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind: string, start: long, end: long>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, base {spans}, spans {spans}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_on(docs))

    def written(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written("base"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
