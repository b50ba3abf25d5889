"""Hashes of words and of runs of words, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_RNG = np.random.default_rng(20)
_BYTES = _RNG.integers(1, 1 << 63, 256, np.uint64)
_PLACES = _RNG.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, text after text, and how many words each text has.

    Words stand between ASCII white space; A-Z count as a-z.
    """
    encoded = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    joined = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    blank = _BLANK[joined]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[joined] * _powers(_BASE, len(joined)), dtype=np.uint64)])
    hashes = mixed((running[ends] - running[starts]) * _powers(_BASE_INVERSE, len(joined))[starts] + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` words; of fewer words, one for all of them."""
    if len(words) < width:
        width = len(words)
    if not width:
        return words
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total += words[k:k + n] * _PLACES[k]
    return mixed(total)


def in_portions(texts: Iterable[str | None], most: int = 1 << 18) -> Iterator[list[str]]:
    """Texts in lists of about ``most`` characters, so that work on them needs little memory."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def words_of(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    for portion in in_portions(texts):
        hashes, counts = word_hashes(portion)
        yield from np.split(hashes, np.cumsum(counts)[:-1])
