"""Token ids of whole texts from a tokenizer file, put together from cached pieces.

The tokenizers in use never let a token cross certain white space, so a text's
ids are the ids of its pieces in order.  Natural text repeats its pieces, which
makes looking them up many times faster than encoding every text afresh.  Texts
of a tokenizer for which this is not known to hold are encoded whole.
"""

from __future__ import annotations

import functools
import json
import re
from array import array

from tokenizers import Tokenizer

# Entries kept per worker process; beyond it the cache starts anew.
CACHE_ENTRIES = 250_000

# A single space between two other characters: a byte-level tokenizer starts a
# new token at such a space.
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


class _Pieces(dict):
    """Ids of pieces as little-endian unsigned 32-bit integers, encoded on first use."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self._encode(piece)
        return ids


class TextTokenizer:
    """Encodes texts exactly as the tokenizer file does, without truncation or padding.

    No begin or end tokens are added; the strings of special tokens inside a
    text become those tokens, which is the tokenizer's default.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self._model = self._tokenizer.model
        splitter = config.get("pre_tokenizer") or {}
        byte_level = splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not config.get("normalizer")
        if byte_level and self._word("Ġthe") == self._whole(" the"):
            self.ids = self._with_spaces
        elif not self._whole(" \n ") and self._whole("The end") == self._word("the") + self._word("end"):
            self.ids = self._without_spaces
        else:
            self.ids = self._whole
        self._first = _Pieces(self._whole)
        self._later = _Pieces(self._later_piece)
        self._plain = _Pieces(self._plain_piece)

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of one lower-case or byte-mapped word, straight from the merge model."""
        return array("I", [token.id for token in self._model.tokenize(word)]).tobytes()

    def _later_piece(self, piece: str) -> bytes:
        """Ids of a piece with the space before it."""
        if piece.isascii():
            if piece.isalpha():
                return self._word("Ġ" + piece)  # byte-level alphabets write the space so
            if piece[-1] in ".," and piece[:-1].isalpha():
                return self._later[piece[:-1]] + self._first[piece[-1]]
        return self._whole(" " + piece)

    def _plain_piece(self, piece: str) -> bytes:
        """Ids of a piece where white space carries no token and case is ignored."""
        if piece.isascii():
            if piece.isalpha():
                lower = piece.lower()
                return self._word(lower) if lower == piece else self._plain[lower]
            if piece and piece[-1] in ".," and piece[:-1].isalpha():
                return self._plain[piece[:-1]] + self._plain[piece[-1]]
        return self._whole(piece)

    def _with_spaces(self, text: str) -> bytes:
        if len(self._first) + len(self._later) > CACHE_ENTRIES:
            self._first.clear()
            self._later.clear()
        first, *later = _INNER_SPACE.split(text)
        return self._first[first] + b"".join(map(self._later.__getitem__, later))

    def _without_spaces(self, text: str) -> bytes:
        if len(self._plain) > CACHE_ENTRIES:
            self._plain.clear()
        return b"".join(map(self._plain.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=4)
def text_tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of a file, loaded once per process."""
    return TextTokenizer(path)
