"""Byte-pair encoding and decoding with a segment tree over pair ranks.

A word starts as single bytes.  The merge rules rank pairs of neighbours; again
and again the lowest-ranked pair, the leftmost of equals, becomes one symbol,
until no pair has a rule.  A segment tree over the neighbours' ranks keeps that
pair at its root, so a merge costs a few updates on the way up from the changed
leaves rather than a scan of the word.

Texts are encoded where they lie, without a shuffle.  Words repeat, so each
worker keeps the ids of those it has met.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichkit.llm.common import lean

# How byte-level tokenizers split a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words kept per worker process; beyond it the cache starts anew.
CACHE_ENTRIES = 400_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(256, 512))
    return [chr(byte if byte in own else next(other)) for byte in range(256)]


class PairRanks:
    """A segment tree over the pairs of neighbours in one word, lowest rank at the root.

    A node holds ``rank * width + position``, so the smallest value is the leftmost
    pair of the lowest rank; a pair without a rule holds ``none``.
    """

    def __init__(self, ranks: list[int | None]):
        self.width = 1 << max(0, len(ranks) - 1).bit_length()
        self.none = 1 << 62
        leaves = [self.none if r is None else r * self.width + i for i, r in enumerate(ranks)]
        self.nodes = [self.none] * self.width + leaves + [self.none] * (self.width - len(leaves))
        for node in range(self.width - 1, 0, -1):
            self.nodes[node] = min(self.nodes[2 * node], self.nodes[2 * node + 1])

    def lowest(self) -> int | None:
        """The position of the pair to merge next."""
        root = self.nodes[1]
        return None if root == self.none else root % self.width

    def set(self, position: int, rank: int | None) -> None:
        nodes, node = self.nodes, self.width + position
        nodes[node] = self.none if rank is None else rank * self.width + position
        while node > 1:
            node >>= 1
            left, right = nodes[2 * node], nodes[2 * node + 1]
            lowest = left if left < right else right
            if nodes[node] == lowest:
                break
            nodes[node] = lowest


# Rules of many words at once, as numbers: rank, position in the word, merged id.
_ID_BITS, _POSITION_BITS = 24, 7
_NO_RULE = np.int64(1 << 62)
#: Longer words are merged one at a time.
_LONGEST_TOGETHER = 64
_WORDS_TOGETHER = 4_096
# Texts whose new words are gathered before they are merged.
_TEXTS = 500


class PairRules:
    """Merge rules of a vocabulary, looked up for many pairs at once."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        if max((max(a, b, merged) for (a, b), (_, merged) in merges.items()), default=0) >= 1 << _ID_BITS:
            raise ValueError(f"token ids must have at most {_ID_BITS} bits")
        keys = np.array([a << _ID_BITS | b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.int64(-1) & np.int64((1 << 62) - 1))
        rules = np.array([rank << _ID_BITS + _POSITION_BITS | merged for rank, merged in merges.values()], np.int64)
        self.rules = np.append(rules[order], _NO_RULE)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rule of each pair; none where either symbol is missing (-1)."""
        keys = left << _ID_BITS | right
        at = np.searchsorted(self.keys[:-1], keys)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.rules[at], _NO_RULE)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the words in the rows of ``symbols``, padded with -1, until no pair has a rule.

        Each row has a segment tree of its own over its pairs, and all trees take
        their next merge together.  Merged-away symbols become -1.
        """
        words, length = symbols.shape
        width = 1 << max(0, length - 1).bit_length()
        nodes = np.full((words, 2 * width), _NO_RULE)
        positions = np.arange(length - 1) << _ID_BITS
        rules = self.of(symbols[:, :-1], symbols[:, 1:])
        nodes[:, width : width + length - 1] = np.where(rules < _NO_RULE, rules + positions, _NO_RULE)
        node = width
        while node > 1:
            node >>= 1
            nodes[:, node : 2 * node] = np.minimum(nodes[:, 2 * node : 4 * node : 2], nodes[:, 2 * node + 1 : 4 * node : 2])
        # One more column stands for the place beyond either end of a word.
        symbols = np.column_stack([symbols, np.full(words, -1)])
        after = np.tile(np.append(np.arange(1, length + 1), length), (words, 1))
        before = np.tile(np.append(np.arange(-1, length - 1) % (length + 1), length), (words, 1))

        rows = np.flatnonzero(nodes[:, 1] < _NO_RULE)
        while len(rows):
            root = nodes[rows, 1]
            at = root >> _ID_BITS & (1 << _POSITION_BITS) - 1
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            symbols[rows, at] = root & (1 << _ID_BITS) - 1
            symbols[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            changed = [width + np.minimum(gone, width - 1)]
            nodes[rows, changed[0]] = np.where(gone < width, _NO_RULE, nodes[rows, changed[0]])
            for place, left, right in ((at, at, following), (previous, previous, at)):
                rules = self.of(symbols[rows, left], symbols[rows, right])
                rules = np.where(rules < _NO_RULE, rules + (place << _ID_BITS), _NO_RULE)
                # The place beyond a word's start has no leaf of its own; what lies at the last one stays.
                leaf = width + np.minimum(place, width - 1)
                nodes[rows, leaf] = np.where(place == length, nodes[rows, leaf], rules)
                changed.append(leaf)
            for _ in range(width.bit_length() - 1):
                changed = [leaf >> 1 for leaf in changed]
                for parent in changed:
                    nodes[rows, parent] = np.minimum(nodes[rows, 2 * parent], nodes[rows, 2 * parent + 1])
            rows = rows[nodes[rows, 1] < _NO_RULE]
        return symbols[:, :-1]


class BytePairCodec:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        ids = config["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"])
        #: Rank and merged id by the ids of two neighbours.
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        characters = byte_characters()
        self.byte_ids = [ids[c] for c in characters]
        self._rules = PairRules(self.merges)
        byte_of = {c: i for i, c in enumerate(characters)}
        self.special = {t["content"]: t["id"] for t in config.get("added_tokens", [])}
        size = 1 + max([*ids.values(), *self.special.values()])
        #: The bytes that each id stands for.
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        #: Ids of words and special tokens, as 32-bit integers.
        self._words: dict[str, bytes] = {}

    def merge(self, word: str) -> tuple[int, ...]:
        """The ids of one word, by merging its bytes."""
        symbols: list[int] = [self.byte_ids[b] for b in word.encode()]
        n = len(symbols)
        if n < 2:
            return tuple(symbols)
        rules = self.merges

        def rank(left: int, right: int) -> int | None:
            rule = rules.get((symbols[left], symbols[right]))
            return None if rule is None else rule[0]

        tree = PairRanks([rank(i, i + 1) for i in range(n - 1)])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (at := tree.lowest()) is not None:
            gone = after[at]
            symbols[at] = rules[symbols[at], symbols[gone]][1]
            symbols[gone] = -1
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
                tree.set(gone, None)
                tree.set(at, rank(at, after[at]))
            else:
                tree.set(at, None)
            if before[at] >= 0:
                tree.set(before[at], rank(before[at], at))
        return tuple(s for s in symbols if s >= 0)

    def _learn(self, words: set[str]) -> None:
        """Merge new words, many at a time."""
        if len(self._words) + len(words) > CACHE_ENTRIES:
            self._words.clear()
        self._words |= {token: np.int32(i).tobytes() for token, i in self.special.items()}
        new = sorted(words - self._words.keys(), key=len)
        data = [word.encode() for word in new]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        byte_ids = np.array(self.byte_ids, np.int64)
        together = np.flatnonzero((sizes >= 2) & (sizes <= _LONGEST_TOGETHER))
        for at in range(0, len(together), _WORDS_TOGETHER):
            some = together[at : at + _WORDS_TOGETHER]
            symbols = np.full((len(some), sizes[some].max()), -1, np.int64)
            inside = np.arange(symbols.shape[1]) < sizes[some][:, None]
            symbols[inside] = byte_ids[np.frombuffer(b"".join(map(data.__getitem__, some)), np.uint8)]
            merged = self._rules.merge(symbols)
            ids, ends = merged[merged >= 0].astype(np.int32).tobytes(), (4 * np.cumsum((merged >= 0).sum(axis=1))).tolist()
            self._words.update(zip(map(new.__getitem__, some), map(ids.__getitem__, map(slice, [0, *ends], ends))))
        for i in np.flatnonzero((sizes < 2) | (sizes > _LONGEST_TOGETHER)):
            self._words[new[i]] = np.array(self.merge(new[i]), np.int32).tobytes()

    def _split(self, text: str) -> list[str]:
        """The words and special tokens of a text."""
        if not any(token in text for token in self.special):
            return WORDS.findall(text)
        parts = self._split_special.split(text)
        return [word for part in parts for word in ([part] if part in self.special else WORDS.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        split = [self._split(text) for text in texts]
        words = set().union(*split)
        if not words <= self._words.keys():
            # All words of these texts stay known until the texts are put together.
            self._learn(words)
        return [b"".join(map(self._words.__getitem__, own)) for own in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, loaded once per process."""
    return BytePairCodec(path)


def _encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: str, decoded: bool) -> Iterator[pa.RecordBatch]:
    """The ids of each text and, if wanted, the text that they decode to."""
    own = codec(vocabulary)
    for batch in batches:
        for at in range(0, len(batch), _TEXTS):
            some = batch.slice(at, _TEXTS)
            ids = own.encode([text or "" for text in some.column(1).to_pylist()])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
            columns = {"doc_id": some.column(0), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))}
            if decoded:
                columns["text"] = pa.array([own.decode(memoryview(i).cast("i")) for i in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)


def _decode_batches(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    decode = codec(vocabulary).decode
    for batch in batches:
        texts = [decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])


def encode(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts: returns ``doc_id`` and ``ids``, an array of integers.

    ``vocabulary`` is the path of a byte-level vocabulary file that every executor
    can open.  No begin or end tokens are added; the string of a special token
    inside a text becomes that token.  NULL and empty texts have no ids, repeated
    rows are encoded as often as they occur, and other columns are ignored.
    """
    return _encoded(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), vocabulary, decoded=False)


def round_trip(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode them again where they lie: ``doc_id``, ``ids`` and ``text``.

    The same as :func:`decode` of :func:`encode`, but the ids do not travel in between.
    """
    return _encoded(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), vocabulary, decoded=True)


def _encoded(rows: DataFrame, vocabulary: str, *, decoded: bool) -> DataFrame:
    fields = [rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]
    schema = T.StructType([*fields, T.StructField("text", T.StringType())] if decoded else fields)
    return rows.mapInArrow(lean(lambda batches: _encode_batches(batches, vocabulary, decoded)), schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids``: adds ``text``, NULL where ``ids`` is NULL.

    Special tokens are written out, and a row without ids has an empty text.
    """
    rows = encoded.select("doc_id", "ids")
    schema = T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())])
    return rows.mapInArrow(lean(lambda batches: _decode_batches(batches, vocabulary)), schema)
