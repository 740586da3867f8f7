"""Remove passages that occur earlier in the corpus, by comparing strings at chosen positions.

Ranking all positions of a corpus would take several times its size, so only some
are chosen, by the text that follows them, and only those with equal text meet.

Every string of ``length`` bytes holds a position whose first 32 bytes have the
least name, and equal strings hold it at equal places.  Comparing at those
positions (about one in 35) is therefore enough to find all repeats:

1. Each such position is ranked by a hash of its first 32 bytes, and its stretch, the
   strings that have chosen it, by a hash of the text they cover.  Positions with a
   unique rank drop out, and so do stretches equal to an earlier one: all of their
   strings are repeats.
2. The strings of the stretches that are left are compared byte by byte at their full
   length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.common import ROW, lean, numbered
from enrichkit.session import stored

#: Bytes of the shortest passage that counts as repeated.
LENGTH = 100
_PREFIX = 32
# Bytes of a text that are ranked at once, and positions compared within a task before the shuffle.
_BLOCK = 1 << 20
_POSITIONS = 500_000
#: Stretches with one rank beyond which their strings are dealt out to several tasks.
TASK_STRETCHES = 2_000

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = np.power(np.uint64(_BASE), np.arange(_BLOCK + 2 * LENGTH + 1, dtype=np.uint64))
_INVERSES = np.power(np.uint64(pow(_BASE, -1, 1 << 64)), np.arange(_BLOCK + 2 * LENGTH + 1, dtype=np.uint64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mixed(names: np.ndarray) -> np.ndarray:
    names = names ^ (names >> np.uint64(32))
    names *= np.uint64(0xD6E8FEB86659FD93)
    names ^= names >> np.uint64(32)
    return names


def stretches(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chosen positions of one text: rank of the prefix, rank of the stretch, first string and their number.

    String ``i`` covers bytes ``i`` to ``i + length``.  The stretches divide all
    strings of the text among the positions chosen.
    """
    parts = []
    strings = len(data) - length + 1
    span = length - _PREFIX + 1
    for at in range(0, strings, _BLOCK):
        block = np.frombuffer(data, np.uint8)[at : at + _BLOCK + length - 1]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTES[block] * _POWERS[: len(block)], out=sums[1:])
        n = len(block) - _PREFIX + 1
        prefix = _mixed((sums[_PREFIX:] - sums[:-_PREFIX]) * _INVERSES[:n])
        # The low bits hold the position, so the least name is the leftmost of equals.
        least = (prefix & np.uint64(~((1 << 21) - 1) & (1 << 64) - 1)) | np.arange(n, dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        count = np.diff(np.append(first, len(least)))
        rank = (least[first] >> np.uint64(21)).astype(np.int64)
        end = first + count - 1 + length
        whole = _mixed((sums[end] - sums[first]) * _INVERSES[first]) + count.astype(np.uint64)
        parts.append((rank, whole.view(np.int64), first + at, count))
    if not parts:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(columns) for columns in zip(*parts))


_RANKED = "rank long, stretch long, doc_id long, row long, first long, strings long, repeated boolean"
_STRETCH_TEXTS = "rank long, part long, parts long, doc_id long, row long, first long, covered binary"


def _rank_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Ranked stretches of each task; those equal to an earlier one of the same group are settled at once."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0

    def settled() -> pa.RecordBatch:
        rank, stretch, doc_id, row, first, strings = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((first, row, doc_id, stretch))
        same = np.zeros(len(order), bool)
        same[1:] = (stretch[order][1:] == stretch[order][:-1]) & (rank[order][1:] == rank[order][:-1])
        repeated = np.zeros(len(order), bool)
        repeated[order] = same
        # Neighbouring repeats become one row.
        order = np.lexsort((first, row))
        own, start, count, again = row[order], first[order], strings[order], repeated[order]
        joins = np.zeros(len(order), bool)
        joins[1:] = again[1:] & again[:-1] & (own[1:] == own[:-1]) & (start[1:] == start[:-1] + count[:-1])
        heads = np.flatnonzero(~joins)
        columns = (rank[order][heads], stretch[order][heads], doc_id[order][heads], own[heads], start[heads],
                   np.add.reduceat(count, heads), again[heads])
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in columns], names=["rank", "stretch", "doc_id", "row", "first", "strings", "repeated"]
        )

    for batch in batches:
        for doc_id, row, text in zip(*batch.columns):
            data = (text.as_py() or "").encode()
            if len(data) < length:
                continue
            rank, stretch, first, strings = stretches(data, length)
            held.append((rank, stretch, np.full(len(rank), doc_id.as_py()), np.full(len(rank), row.as_py()), first, strings))
            size += len(rank)
            if size >= _POSITIONS:
                yield settled()
                held, size = [], 0
    if held:
        yield settled()


def _text_batches(batches: Iterator[pa.RecordBatch], length: int, task_stretches: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each undecided stretch; those of a frequent rank once for each task that compares some of its strings."""
    for batch in batches:
        rows = []
        for doc_id, row, text, undecided in zip(*batch.columns):
            if not undecided.is_valid:
                continue
            data = (text.as_py() or "").encode()
            for s in undecided.as_py():
                covered = data[s["first"] : s["first"] + s["strings"] + length - 1]
                parts = 1 + s["n"] // task_stretches
                chosen = {0} if parts == 1 else {hash_of(covered[i : i + length]) % parts for i in range(s["strings"])}
                rows += [(s["rank"], part, parts, doc_id.as_py(), row.as_py(), s["first"], covered) for part in chosen]
        if rows:
            types = (*[pa.int64()] * 6, pa.binary())
            names = ("rank", "part", "parts", "doc_id", "row", "first", "covered")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def hash_of(string: bytes) -> int:
    """A hash that all Python processes agree on."""
    return int.from_bytes(string[:8], "little") * _BASE % (1 << 61) ^ int.from_bytes(string[-8:], "little") * _BASE % (1 << 61)


def _compare_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Strings of sorted stretches that an earlier stretch of the same rank, or the same one, already has."""
    key, seen = None, set()
    for batch in batches:
        found = []
        for rank, part, parts, _, row, first, covered in zip(*(c.to_pylist() for c in batch.columns)):
            if (rank, part) != key:
                key, seen = (rank, part), set()
            start = None
            strings = len(covered) - length + 1
            for i in range(strings):
                string = covered[i : i + length]
                again = string in seen
                if not again and (parts == 1 or hash_of(string) % parts == part):
                    seen.add(string)
                if again and start is None:
                    start = i
                elif not again and start is not None:
                    found.append((row, first + start, i - start))
                    start = None
            if start is not None:
                found.append((row, first + start, strings - start))
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*found)], names=["row", "first", "strings"]
            )


def _removed(runs: list[dict] | None, data: bytes, length: int, whole_characters: bool) -> list[tuple[int, int]]:
    """Joined spans of all repeated strings; with whole characters, a span never splits one."""
    spans: list[tuple[int, int]] = []
    for run in sorted(runs or [], key=lambda r: r["first"]):
        start, end = run["first"], run["first"] + run["strings"] + length - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    if whole_characters:
        inside = lambda at: at < len(data) and data[at] & 0xC0 == 0x80
        for i, (start, end) in enumerate(spans):
            while inside(start):
                start += 1
            while inside(end):
                end -= 1
            spans[i] = start, end
    return spans


def _cut_batches(batches: Iterator[pa.RecordBatch], length: int, whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, found, kept = [], [], []
        for text, runs in zip(batch.column(2), batch.column(3)):
            data = (text.as_py() or "").encode()
            spans = _removed(runs.as_py(), data, length, whole_characters)
            ends = [0, *(x for span in spans for x in span), len(data)]
            sizes.append(len(data))
            found.append([{"start": s, "end": e} for s, e in spans])
            kept.append(b"".join(data[s:e] for s, e in zip(ends[::2], ends[1::2])))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(found, span), pa.array(kept, pa.binary())],
            names=["doc_id", "row", "n_bytes", "spans", "kept"],
        )


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   whole_characters: bool = False, task_stretches: int = TASK_STRETCHES, row_col: str | None = None) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, in a row before it with the same
    id, or before it in the same text.  Texts are taken as UTF-8, strings never cross documents, and they are
    judged on the whole input, not on what is left of it.  Returns ``doc_id``,
    ``n_bytes``, ``spans`` (the bytes removed, as ``start`` and exclusive ``end``) and
    ``kept`` (the other bytes).  With ``whole_characters`` a character of which only
    some bytes repeat is kept, so ``kept`` is always valid text.

    Ids must be integers.  Rows with equal ids are cut one by one, so the first of
    several copies keeps its text.  A row without an id loses nothing and matches
    nothing; NULL and empty texts have no spans, other columns are ignored, and an
    empty table gives no rows.

    ``row_col`` names a column of distinct integers in a table whose rows are stored
    with them, as :func:`~enrichkit.llm.common.numbered` gives; it is returned too.
    Without it the rows are numbered here.
    """
    if length < 2 * _PREFIX:
        raise ValueError(f"length must be at least {2 * _PREFIX}")
    columns = F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    rows = docs.select(*columns, F.col(row_col).alias("row")) if row_col else numbered(docs.select(*columns)).withColumnRenamed(ROW, "row")
    rows = rows.select("doc_id", "row", "text")
    ranked = rows.where("doc_id is not null").mapInArrow(lean(lambda batches: _rank_batches(batches, length)), _RANKED)
    # Settled stretches need no company: a key of their own spreads them.
    keyed = ranked.withColumn("rank", F.when(F.col("repeated"), F.xxhash64("row", "first")).otherwise(F.col("rank")))
    by_rank = "partition by rank order by repeated, stretch, doc_id, row, first"
    all_of_it = f"over ({by_rank} rows between unbounded preceding and unbounded following)"
    compared = keyed.withColumns({
        "again": F.expr(f"repeated or coalesce(stretch = lag(stretch) over ({by_rank}), false)"),
        "n": F.expr(f"count(*) {all_of_it}"),
        "differs": F.expr(f"min(stretch) {all_of_it} <> max(stretch) {all_of_it}"),
    })
    repeats = stored(compared.where("again or differs").select("rank", "row", "first", "strings", "n", "again"), "repeats")

    undecided = repeats.where("not again").groupBy("row").agg(
        F.collect_list(F.struct("rank", "first", "strings", "n")).alias("undecided")
    )
    decided = (
        rows.join(undecided, "row", "left").select("doc_id", "row", "text", "undecided")
        .mapInArrow(lean(lambda batches: _text_batches(batches, length, task_stretches)), _STRETCH_TEXTS)
        .repartition("rank", "part").sortWithinPartitions("rank", "part", "doc_id", "row", "first")
        .mapInArrow(lean(lambda batches: _compare_batches(batches, length)), "row long, first long, strings long")
    )
    runs = (
        repeats.where("again").select("row", "first", "strings").unionByName(decided)
        .groupBy("row").agg(F.collect_list(F.struct("first", "strings")).alias("runs"))
    )
    cut = rows.join(runs, "row", "left").select("doc_id", "row", "text", "runs").mapInArrow(
        lean(lambda batches: _cut_batches(batches, length, whole_characters)),
        "doc_id long, row long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )
    return cut.withColumnRenamed("row", row_col) if row_col else cut.drop("row")
