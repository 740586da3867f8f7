"""Group near-duplicate documents with a multi-index join of MinHash signatures.

A document is the set of its five-word shingles.  Its signature holds 45 values of
32 bits; the more of them two documents share, the more alike their sets are.  The
values are split into nine chunks of five.  Two signatures that differ in at most 17
values differ in at most one value of some chunk (pigeonhole), so they agree on that
chunk with one value left out.  Looking up every chunk with each value left out in
turn therefore finds all pairs within that distance and most pairs beyond it: of sets
with similarity 0.8 it misses about one pair in 100,000.

The pairs so found are confirmed on the full sets.  Large groups are never expanded
into all their pairs:

* Documents with equal sets stand for each other and are looked up once.
* A document can only be linked if enough of its shingles occur elsewhere; heavily
  edited copies drop out by that count.
* In each bucket the documents are first compared with the one that has most
  company, which connects the copies of a common original.  Only documents that are
  not connected by then, and could be alike by their counts and by a finer sketch of
  their sets, are compared in pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.common import ROW, WORD, lean, numbered
from enrichkit.operators.components import connected_components
from enrichkit.session import discard, stored

SHINGLE_WORDS = 5
CHUNKS = 9
CHUNK_VALUES = 5
VALUES = CHUNKS * CHUNK_VALUES
#: Signatures that differ in no more values than this always meet.
DISTANCE = 2 * CHUNKS - 1

_WORD = re.compile(WORD)
_UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CACHE_ENTRIES = 200_000
#: Ranges of hashes that a sketch keeps the least shingle of.
RANGES = 512
# Shingles whose signature values are computed at once.
_ROWS = 4096


class _WordHashes(dict):
    """Hashes of words with A-Z in lower case."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.translate(_UPPER))
        return value


_word_hashes = _WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    A text of one to four words is one shingle; a text without words has none.
    """
    if len(_word_hashes) > _CACHE_ENTRIES:
        _word_hashes.clear()
    words = _WORD.findall(text or "")
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    if not words:
        return hashes
    size = min(SHINGLE_WORDS, len(words))
    value = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        value = _mixed(value * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(value)


def signature(values: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions, cut to 32 bits."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), _ROWS):
        hashed = values[at : at + _ROWS, None] * _FACTORS
        hashed ^= hashed >> np.uint64(29)
        hashed *= np.uint64(0xBF58476D1CE4E5B9)
        np.minimum(least, hashed.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketch(values: np.ndarray) -> np.ndarray:
    """A piece of the least value of a sorted set in each range of hashes, 0 where there is none."""
    ranges = (values >> np.uint64(55)).astype(np.int64)
    first = np.flatnonzero(np.diff(ranges, prepend=-1))
    found = np.zeros(RANGES, np.int16)
    found[ranges[first]] = 1 + (values[first] & np.uint64(0x3FFF)).astype(np.int16)
    return found


def _sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in batch.column(2):
            values = shingles(text.as_py())
            sizes.append(len(values))
            digests.append(xxhash.xxh3_128_digest(values.tobytes()))
            signatures.append(signature(values) if len(values) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.list_(pa.int32()))],
            names=["doc_id", "row", "n_shingles", "digest", "signature"],
        )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([values.view(np.int64) for values in sets], pa.list_(pa.int64())), pa.array(map(sketch, sets), pa.list_(pa.int16()))],
            names=["id", "shingles", "sketch"],
        )


def most_differing(similarity: int) -> int:
    """Signature values in which a pair may differ before its sets are left uncompared.

    The least number, :data:`DISTANCE` at least, that loses fewer pairs of sets with
    ``similarity`` percent than the buckets do.
    """
    differs = 1 - similarity / 100

    def beyond(values: int, most: int) -> float:
        return sum(comb(values, i) * differs**i * (1 - differs) ** (values - i) for i in range(most + 1, values + 1))

    never_meet = beyond(CHUNK_VALUES, 1) ** CHUNKS
    return next(most for most in range(DISTANCE, VALUES + 1) if beyond(VALUES, most) <= never_meet)


def may_be_alike(similarity: int) -> Column:
    """Whether the sketches of a pair leave it possible that the sets (of ``n`` and ``n_a`` shingles) are alike.

    A sketch samples the union of both sets.  The least agreement allowed lies 4.5
    standard errors below ``similarity``; they shrink as the sample nears the whole union.
    """
    s = similarity / 100
    count = lambda condition: f"size(filter(zip_with(sketch, sketch_a, (x, y) -> {condition}), hit -> hit))"
    agree, sampled = count("x = y and x <> 0"), count("x <> 0 or y <> 0")
    error = f"sqrt(m * {s * (1 - s)}D * greatest(0D, 1 - m * {1 + s}D / (n + n_a)))"
    return F.expr(f"{agree} + 2 >= aggregate(array({sampled}), 0D, (least, m) -> {s}D * m - 4.5D * {error})")


def _keys(signature: str) -> Column:
    """A key for each chunk of a signature with each of its values left out."""
    return F.array(*(
        F.xxhash64(F.lit(chunk * CHUNK_VALUES + left_out), *(
            F.get(signature, F.lit(chunk * CHUNK_VALUES + i)) for i in range(CHUNK_VALUES) if i != left_out
        ))
        for chunk in range(CHUNKS) for left_out in range(CHUNK_VALUES)
    ))


def _buckets(signatures: DataFrame) -> DataFrame:
    """Documents by the keys of their signatures, where two or more meet."""
    keyed = signatures.select("id", F.explode(_keys("signature")).alias("bucket"))
    met = keyed.withColumn("members", F.expr("count(*) over (partition by bucket)")).where("members > 1")
    return stored(met, "buckets")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs whose full sets are at least ``similarity`` percent alike."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    alike = 100 * shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)
    return pairs.join(left, "a").join(right, "b").where(alike).select("a", "b")


def _linked(buckets: DataFrame, signatures: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The root of each document that has links, from enough confirmed links to connect all that are linked."""
    # A shingle with one owner cannot be shared; too many of them rule out every link.
    alone = (
        sets.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("owners"), F.min("id").alias("id")).where("owners = 1")
        .groupBy("id").agg(F.count("*").alias("alone"))
    )
    sizes = sets.select("id", F.size("shingles").alias("n")).join(alone, "id", "left").na.fill(0, ["alone"])
    linkable = sizes.where(F.lit(100) * (F.col("n") - F.col("alone")) >= F.lit(similarity) * F.col("n"))
    company = buckets.groupBy("id").agg(F.sum("members").alias("company"))
    ranked = stored(buckets.select("bucket", "id").join(linkable.join(company, "id"), "id"), "ranked")
    # What two documents can share at most, given the shingles that nobody else has.
    possible = F.expr(f"100 * least(n - alone, n_a - alone_a) >= {similarity} * greatest(n + alone_a, n_a + alone)")

    # First every document meets the one with most company in each of its buckets.
    heads = ranked.groupBy("bucket").agg(F.max(F.struct("company", -F.col("id"), "n", "alone")).alias("head"))
    heads = heads.select("bucket", -F.col("head.col2"), "head.n", "head.alone").toDF("bucket", "a", "n_a", "alone_a")
    pairs = ranked.join(heads, "bucket").where(possible & (F.col("id") != F.col("a"))).select("a", F.col("id").alias("b"))
    links = stored(_confirmed(pairs.distinct(), sets, similarity), "links")

    # Then those that are still apart meet, each pair in the least of its common buckets.
    roots = connected_components(links)
    apart = F.expr("min(root) over (partition by bucket) <> max(root) over (partition by bucket)")
    rest = ranked.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")).withColumn("apart", apart).where("apart")
    rest = rest.join(signatures, "id").join(sets.select("id", "sketch"), "id")
    rest = stored(rest.select("bucket", "id", "root", "n", "alone", "signature", _keys("signature").alias("keys"), "sketch"), "apart")
    other = rest.select("bucket", *(F.col(c).alias(f"{c}_a") for c in rest.columns if c != "bucket"))
    close = F.expr(f"size(filter(zip_with(signature, signature_a, (x, y) -> x <> y), differs -> differs)) <= {most_differing(similarity)}")
    once = F.array_min(F.array_intersect("keys", "keys_a")) == F.col("bucket")
    pairs = rest.join(other, "bucket").where(F.expr("id > id_a and root <> root_a") & possible & close & may_be_alike(similarity) & once)
    more = stored(_confirmed(pairs.select(F.col("id_a").alias("a"), F.col("id").alias("b")), sets, similarity), "links")
    found = roots if more.isEmpty() else connected_components(links.union(more))
    discard(ranked, rest, links, more)
    return found


def group_near_duplicates(docs: DataFrame, *, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text",
                          row_col: str | None = None) -> DataFrame:
    """Group documents whose shingle sets are at least ``similarity`` percent alike (intersection by union).

    Documents are linked directly or through others.  Returns a row for each
    document: ``doc_id``, ``n_shingles``, ``component_id`` (the least id of its group)
    and ``kept``, true for one row of each group: the first with that id.

    Ids must be integers.  Rows with equal ids are documents of their own, and so are
    rows without an id; these lead a group, with a NULL ``component_id``, only if
    nothing in it has an id.  Documents without words (or NULL) are linked with nothing
    and kept.  Other columns are ignored, and an empty table gives no rows.

    ``row_col`` names a column of distinct integers in a table whose rows are stored
    with them, as :func:`~enrichkit.llm.common.numbered` gives; it is returned too.
    Without it the rows are numbered here.
    """
    columns = F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    rows = docs.select(*columns, F.col(row_col).alias("row")) if row_col else numbered(docs.select(*columns)).withColumnRenamed(ROW, "row")
    signed = stored(
        rows.select("doc_id", "row", "text")
        .mapInArrow(lean(_sign_batches), "doc_id long, row long, n_shingles long, digest binary, signature array<int>"), "signatures"
    )
    # Documents with equal sets are one class, named by the row that leads it: the least id, and any id before none.
    lead = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    classes = stored(
        signed.where("n_shingles > 0").groupBy("digest")
        .agg(F.min(lead).alias("lead"), F.first("signature").alias("signature"))
        .select("digest", "lead", F.col("lead.row").alias("id"), "signature"), "classes"
    )
    buckets = _buckets(classes)
    members = buckets.select("id").distinct()
    sets = stored(
        rows.join(members, F.col("row") == F.col("id"), "left_semi").select("row", "text")
        .mapInArrow(lean(_set_batches), "id long, shingles array<long>, sketch array<short>"), "sets"
    )
    roots = _linked(buckets, classes.select("id", "signature"), sets, similarity)
    linked = stored(classes.select("id", "lead").join(roots, "id"), "linked")
    leads = linked.groupBy("root").agg(F.min("lead").alias("first"))
    first = linked.select("id", "root").join(leads, "root").select("id", "first")
    named = stored(classes.join(first, "id", "left").select("digest", F.coalesce("first", "lead").alias("first")), "components")
    discard(classes, buckets, sets, linked)
    without_words = F.col("n_shingles") == 0
    grouped = signed.join(named, "digest", "left").select(
        "doc_id", "row", "n_shingles",
        F.when(without_words, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (without_words | (F.col("row") == F.col("first.row"))).alias("kept"),
    )
    return grouped.withColumnRenamed("row", row_col) if row_col else grouped.drop("row")
