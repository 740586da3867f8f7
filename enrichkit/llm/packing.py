"""Pack documents into training sequences of a fixed number of tokens.

Every document's ids are followed by an end token.  Documents longer than a
sequence are first cut into full sequences; what remains is placed by best-fit
decreasing: longest first, each into the open sequence with the least room that
still holds it.  A segment tree over the room left finds that sequence in
logarithmic time.  Sequences that still have room at the end are then filled by
cutting the documents of the emptiest ones, so that hardly any padding is left.

Packing needs no shuffle: each task packs the documents it reads, in groups of a
bounded number of tokens, and leaves at most one partly filled sequence a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.tokens import text_tokenizer

SEQUENCE_TOKENS = 2048
# Tokens packed together in one task; they take four bytes each.
GROUP_TOKENS = 4_000_000
# Shorter pieces are not cut off a document to fill a gap.
LEAST_CUT = 16
_ID_BYTES = 4

COLUMNS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class RoomTree:
    """Open sequences by the room they have left, in a segment tree.

    A leaf stands for an amount of room and holds the sequences that have it; an
    inner node counts the sequences below it.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the least room that is at least ``length``."""
        node = self.leaves + length
        if not self.count[node]:
            # Up to the first ancestor with an occupied right sibling, then down to its leftmost leaf.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1


@dataclass
class Piece:
    """A run of a document's ids; ``row`` tells the document apart within the task."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // _ID_BYTES

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        at = tokens * _ID_BYTES
        return (
            Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:at]),
            Piece(self.doc_id, self.doc_tokens, self.start + tokens, self.ids[at:]),
        )


def best_fit_decreasing(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Sequences of at most ``size`` tokens, each a list of whole pieces."""
    tree, sequences = RoomTree(size), []
    for piece in sorted(pieces, key=len, reverse=True):
        found = tree.take_tightest(len(piece))
        if found is None:
            found = size, len(sequences)
            sequences.append([])
        room, sequence = found
        sequences[sequence].append(piece)
        tree.add(room - len(piece), sequence)
    return sequences


def fill_gaps(sequences: list[list[Piece]], size: int, least: int) -> list[list[Piece]]:
    """Take the emptiest sequences apart to fill the gaps of at least ``least`` tokens in the others."""
    room = {i: size - sum(map(len, s)) for i, s in enumerate(sequences)}
    waiting = sorted((i for i in room if room[i] >= least), key=room.get)
    done = [s for i, s in enumerate(sequences) if room[i] < least]
    spare: list[Piece] = []
    while waiting:
        sequence = sequences[waiting.pop(0)]
        left = size - sum(map(len, sequence))
        while left >= least and (spare or waiting):
            piece = spare.pop() if spare else None
            if piece is None:
                spare = sequences[waiting.pop()]
                continue
            if len(piece) > left:
                piece, rest = piece.cut(left)
                spare.append(rest)
            sequence.append(piece)
            left -= len(piece)
        done.append(sequence)
    while spare:  # what the last opened sequence still held
        done.append([])
        left = size
        while spare and left:
            piece = spare.pop()
            if len(piece) > left:
                piece, rest = piece.cut(left)
                spare.append(rest)
            done[-1].append(piece)
            left -= len(piece)
    return done


def _pack_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, size: int, group_tokens: int,
                  least_cut: int) -> Iterator[pa.RecordBatch]:
    encode = text_tokenizer(tokenizer).ids
    end = end_id.to_bytes(_ID_BYTES, "little")
    # Sequences are numbered within the task, below the partition's own range of numbers.
    number = TaskContext.get().partitionId() << 33
    full: list[list[Piece]] = []
    short: list[Piece] = []
    held = 0
    id_type = None

    def packed() -> Iterator[pa.RecordBatch]:
        nonlocal number, full, short, held
        sequences = full + fill_gaps(best_fit_decreasing(short, size), size, least_cut)
        for at in range(0, len(sequences), 1024):
            rows = []
            for sequence in sequences[at : at + 1024]:
                offset = 0
                for piece in sequence:
                    rows.append((piece.doc_id, piece.start, len(piece), piece.ids, piece.doc_tokens, number, offset))
                    offset += len(piece)
                number += 1
            doc_ids, *rest = zip(*rows)
            types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, id_type), *map(pa.array, rest, types)], names=names)
        full, short, held = [], [], 0

    for batch in batches:
        id_type = batch.column(0).type
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py() or "") + end
            tokens = len(ids) // _ID_BYTES
            whole = tokens - tokens % size
            for start in range(0, whole, size):
                full.append([Piece(doc_id, tokens, start, ids[start * _ID_BYTES : (start + size) * _ID_BYTES])])
            if whole < tokens:
                short.append(Piece(doc_id, tokens, whole, ids[whole * _ID_BYTES :]))
            held += tokens
            if held >= group_tokens:
                yield from packed()
    if full or short:
        yield from packed()


def pack(docs: DataFrame, tokenizer: str, *, end_id: int, id_col: str = "doc_id", text_col: str = "text",
         size: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS, least_cut: int = LEAST_CUT) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    Returns a row for each piece of a document: ``doc_id``, ``start`` (the
    document's tokens before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens`` (end token included),
    ``sequence_id`` and ``offset`` (the sequence's tokens before the piece).  Each
    token lies in exactly one piece.  A NULL or empty text gives one piece with
    the end token alone; repeated rows are packed as often as they occur, NULL ids
    are kept, other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {COLUMNS}"
    return rows.mapInArrow(lambda batches: _pack_batches(batches, tokenizer, end_id, size, group_tokens, least_cut), schema)


def padding(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> int:
    """Tokens of padding that sequences of the given lengths need; a power of two needs none."""
    lengths = np.asarray(lengths, dtype=np.int64)
    return int(np.where(lengths & (lengths - 1), size - lengths, 0).sum())
