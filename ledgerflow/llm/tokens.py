"""Encoding texts with a ``tokenizers`` file, remembering the ids of words already seen."""

from __future__ import annotations

import os
import re

import numpy as np

# A blank inside a longer run of white space: the run is one unit for the
# tokenizer, so a text with such a blank is encoded as a whole.
_INNER_BLANK = re.compile(r"\s \s")
# Latin words, signs other than apostrophes, and single line ends: texts of
# only these split in the same way wherever they stand.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_SIGNS = r'!-&(-/:-@\[-`{-~'
_PLAIN = re.compile(rf"[{_LETTERS}{_SIGNS}](?:[{_LETTERS}{_SIGNS}]|\n(?!\n))*")
_PIECE = re.compile(rf"[{_LETTERS}]+|[{_SIGNS}]+|\n")

# Byte-level vocabularies write each byte as one printable character: bytes
# that print stand for themselves, the others follow from U+0100 in order.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}

_LOADED: dict[str, "WordEncoder"] = {}


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordEncoder(dict):
    """Gives the ids that the tokenizer gives for a whole text, from parts of it.

    A byte-level tokenizer of this kind first splits a text into words, and a
    blank with other text on either side always starts a new one. Encoding the
    parts between such blanks by themselves thus gives the same ids, and most
    parts occur again and again. As a dict, it holds the ids of parts that
    follow a blank, and works them out when they are first asked for.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.max_words = max_words
        # Texts in which one of these stands are encoded as a whole: it is one token wherever it is.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces: dict[str, bytes] = {}
        self.spaced_out = False

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, signs: str) -> bytes:
        """Ids of one word in the vocabulary's own spelling."""
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(signs)])

    def _piece(self, piece: str) -> bytes:
        """Ids of a word or a run of signs without a blank before it, or of a line end."""
        found = self.pieces.get(piece)
        if found is None:
            found = self._word(piece.encode().decode("latin-1").translate(_BYTE_SIGNS))
            if len(self.pieces) < self.max_words // 4:
                self.pieces[piece] = found
        return found

    def __missing__(self, part: str) -> bytes:
        if part.isalpha() and part.isascii():
            ids = self._word("\u0120" + part)
        elif part[-1:] in (",", ".") and part[:-1].isalpha() and part.isascii():
            ids = self[part[:-1]] + self._piece(part[-1])
        elif _PLAIN.fullmatch(part):
            first, *more = _PIECE.findall(part)
            if more:
                ids = self[first] + b"".join(map(self._piece, more))
            else:
                ids = self._word((" " + part).encode().decode("latin-1").translate(_BYTE_SIGNS))
        else:
            self.spaced_out |= not part or part[0].isspace()
            return self._whole(" " + part)
        if len(self) < self.max_words:
            self[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of one text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(t in text for t in self.added):
            return self._whole(text)
        first, *rest = text.split(" ")
        self.spaced_out = False
        ids = b"".join(map(self.__getitem__, rest))
        if self.spaced_out and _INNER_BLANK.search(text):
            return self._whole(text)
        return self._whole(first) + ids if first else ids


def encoder(path: str) -> WordEncoder:
    """The encoder of this worker process for a tokenizer file."""
    if path not in _LOADED:
        _LOADED[path] = WordEncoder(path)
    return _LOADED[path]
