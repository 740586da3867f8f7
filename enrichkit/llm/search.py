"""Rank all documents for short texts by the words they share, scoring few of them exactly.

A document's weight for a term grows with the term's rarity and its frequency there.
Seen as vectors over the terms of all items, a score is an inner product, which no
document can exceed by more than its vector's length allows:

1. Tasks count the items' terms in each text, and sums over all texts give the weights.
2. Vectors are ordered by length and read in buckets, longest first.  An item skips a
   bucket once the lengths of both vectors, multiplied, stay below the least score that
   would still rank (Cauchy-Schwarz).
3. Inside a bucket, the coordinates of the item's rare terms are taken exactly and only
   the rest is bounded by lengths.  What passes is scored exactly, in integers.

A first look at the longest vectors gives every task a score to start from.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.llm.common import lean, terms_of
from enrichkit.session import stored

#: Documents returned for each item.
RESULTS = 50
#: Items that are ranked in one pass over the documents.
ITEMS = 1_000
#: Longest vectors that are searched first, to give all tasks a least score.
FIRST_VECTORS = 4_096
_BUCKET = 1_024
# Scores are bounded in doubles; this much more is allowed for their rounding.
_ROUNDING = 1 + 1e-9
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Items:
    """Items of one pass: their ids, and their terms as places in a common vocabulary."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]

    @classmethod
    def of_texts(cls, items: list[tuple[object, str]]) -> Items:
        vocabulary: dict[bytes, int] = {}
        places = [np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text)}), np.int64) for _, text in items]
        return cls([item_id for item_id, _ in items], places, vocabulary)


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that so many of the documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _count_batches(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Terms with repeats of each text, and how often it holds each term of the vocabulary."""
    for batch in batches:
        sizes, ends, places, times = [], [0], [], []
        for text in batch.column(1):
            terms = terms_of(text.as_py())
            found = Counter(map(vocabulary.get, terms))
            found.pop(None, None)
            sizes.append(len(terms))
            places += found.keys()
            times += found.values()
            ends.append(len(places))
        ends = pa.array(ends, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(places, pa.int32())),
             pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))],
            names=["doc_id", "n_terms", "terms", "times"],
        )


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list starts, with the end of the last."""
    ends = column.offsets.to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), ends - ends[0]


def _vector_batches(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, all_terms: int) -> Iterator[pa.RecordBatch]:
    """What each term adds to a document's score, and the length of its vector."""
    scale = np.sqrt(np.maximum(weights, 1))
    for batch in batches:
        terms, ends = _flat(batch.column(2))
        times, _ = _flat(batch.column(3))
        size = 50 + 50 * batch.column(1).to_numpy() * documents // all_terms
        times = times.astype(np.int64)
        scores = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(size, np.diff(ends))))
        lengths = np.sqrt(np.add.reduceat((scores / scale[terms]) ** 2, ends[:-1])) if len(terms) else np.zeros(0)
        lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(lengths), lists(terms, pa.int32()), lists(scores, pa.int64())],
            names=["doc_id", "length", "terms", "scores"],
        )


class Searcher:
    """The best documents of each item among the buckets seen so far."""

    def __init__(self, items: Items, weights: np.ndarray, least: dict[int, int], results: int):
        self.items, self.results = items, results
        self.scale = np.sqrt(np.maximum(weights, 1))
        # An item's rarest terms are few documents' terms, so taking them exactly is cheap and rules out most.
        self.rare, self.common_length, self.length = [], [], []
        for terms in items.terms:
            order = terms[np.argsort(-weights[terms], kind="stable")]
            rare = order[: (3 * len(order) + 3) // 4]
            self.rare.append(rare)
            self.length.append(math.sqrt((self.scale[terms] ** 2).sum()))
            self.common_length.append(math.sqrt((self.scale[order[len(rare):]] ** 2).sum()))
        self.least = np.array([max(1, least.get(i, 1)) for i in range(len(items.terms))])
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.terms]
        self.scored = 0

    def search(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, scores: np.ndarray, ends: np.ndarray) -> None:
        """Take in one bucket of vectors."""
        reach = np.array(self.length) * lengths.max() * _ROUNDING
        rows = np.repeat(np.arange(len(ids)), np.diff(ends))
        order = np.argsort(terms, kind="stable")
        by_term = np.searchsorted(terms[order], np.arange(len(self.scale) + 1))
        coordinates = scores / self.scale[terms]
        for item in np.flatnonzero(reach >= self.least):
            entries = np.concatenate([order[by_term[t] : by_term[t + 1]] for t in self.rare[item]]) if len(self.rare[item]) else order[:0]
            exact = np.bincount(rows[entries], scores[entries], len(ids))
            rest = lengths**2 - np.bincount(rows[entries], coordinates[entries] ** 2, len(ids))
            bound = exact + self.common_length[item] * np.sqrt(np.maximum(rest, 0) + 1e-6 * lengths**2)
            passed = np.flatnonzero(bound * _ROUNDING >= self.least[item])
            if len(passed):
                self._score(item, passed, ids, terms, scores, ends)

    def _score(self, item: int, passed: np.ndarray, ids: np.ndarray, terms: np.ndarray, scores: np.ndarray, ends: np.ndarray) -> None:
        self.scored += len(passed)
        wanted = np.zeros(len(self.scale), bool)
        wanted[self.items.terms[item]] = True
        counts = ends[passed + 1] - ends[passed]
        starts = np.cumsum(counts) - counts
        entries = np.arange(counts.sum()) + np.repeat(ends[passed] - starts, counts)
        exact = np.add.reduceat(np.where(wanted[terms[entries]], scores[entries], 0), starts)
        ranks = exact >= self.least[item]
        value, doc = (np.concatenate(c) for c in zip(self.found[item], (exact[ranks], ids[passed[ranks]])))
        if len(value) > self.results:
            best = np.lexsort((doc, -value))[: self.results]
            value, doc = value[best], doc[best]
        if len(value) == self.results:
            self.least[item] = max(self.least[item], value.min())
        self.found[item] = value, doc

    def batch(self) -> pa.RecordBatch:
        item = np.repeat(np.arange(len(self.found)), [len(value) for value, _ in self.found])
        value, doc = (np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*self.found)) if self.found else (item, item)
        return pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int64()), pa.array(doc, pa.int64(), mask=doc == _NO_ID), pa.array(value, pa.int64())], names=["item", "doc_id", "score"]
        )


def _search_batches(batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, least: dict[int, int], results: int) -> Iterator[pa.RecordBatch]:
    searcher = Searcher(items, weights, least, results)
    for batch in batches:
        for at in range(0, len(batch), _BUCKET):
            bucket = batch.slice(at, _BUCKET)
            terms, ends = _flat(bucket.column(2))
            scores, _ = _flat(bucket.column(3))
            ids = bucket.column(0).fill_null(_NO_ID).to_numpy()
            searcher.search(ids, bucket.column(1).to_numpy(), terms, scores, ends)
    yield searcher.batch()


def _rank_block(texts: DataFrame, items: Items, results: int) -> DataFrame:
    """The best documents for the items of one pass: ``item`` (its place), ``doc_id``, ``score``."""
    counted = stored(
        texts.mapInArrow(lean(lambda batches: _count_batches(batches, items.vocabulary)), "doc_id long, n_terms long, terms array<int>, times array<int>"),
        "term-counts",
    )
    documents, all_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row for each term at most
    weights = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(items.vocabulary))], np.int64)

    vectors = stored(
        counted.where("size(terms) > 0")
        .mapInArrow(lean(lambda batches: _vector_batches(batches, weights, documents, all_terms)), "doc_id long, length double, terms array<int>, scores array<long>"),
        "vectors",
    )
    found = "item long, doc_id long, score long"
    longest = vectors.orderBy(F.desc("length")).limit(FIRST_VECTORS)
    first = longest.mapInArrow(lean(lambda batches: _search_batches(batches, items, weights, {}, results)), found)
    enough = first.groupBy("item").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= results)
    least = {row.item: row.least for row in enough.collect()}
    # Equal lengths are dealt out by id, so that many copies of a text do not meet in one task.
    ordered = vectors.repartitionByRange(F.desc("length"), F.xxhash64("doc_id")).sortWithinPartitions(F.desc("length"))
    return ordered.mapInArrow(lean(lambda batches: _search_batches(batches, items, weights, least, results)), found)


def rank_documents(docs: DataFrame, items: DataFrame, *, results: int = RESULTS, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``results`` best documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower
    case.  Only scores above 0 rank, so an item that shares no term with any document
    has no rows; neither has an item without text.  Equal scores rank by id, and
    documents without an id after the others.  Repeated documents rank each; items with
    equal ids are one item, which has the terms of all its texts.  Ids of documents must
    be integers.  Other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    named = items.groupBy(F.col(item_col).alias("item_id")).agg(F.array_join(F.sort_array(F.collect_set(item_text_col)), "\n").alias("text"))
    id_type = named.schema["item_id"].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item_id {id_type}, doc_id long, score long")
    rows = iter(named.toLocalIterator())
    while block := [(row.item_id, row.text) for row in islice(rows, ITEMS)]:
        known = Items.of_texts(block)
        ids = spark.createDataFrame(list(enumerate(known.ids)), f"item long, item_id {id_type}")
        ranked = ranked.union(_rank_block(texts, known, results).join(F.broadcast(ids), "item").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
    return best.select("item_id", "rank", "doc_id", "score")
