"""Score texts for toxicity by the labelled examples that are most like them.

Examples and texts are vectors of telling words, weighted by frequency and rarity.  The
examples with the highest cosine vote on a text, each with its similarity as weight,
and are returned as evidence.

* Words are cut to their first letters, which endings leave alone, and a word that is
  frequent in a text is also a word of its own.  Telling are those that toxic examples
  hold far more often, by their odds and by a likelihood-ratio test.  A word counts once
  for each word that it follows, so a passage that many examples copy does not make its
  words telling.
* Votes are weighted so that the labels count in proportion to their share among all
  labelled documents, and a base rate joins them; scores can be read as probabilities.
* The examples lie in an inverted index whose blocks know the greatest weight of each
  word.  A search scores only blocks that can still hold one of the nearest, so the
  neighbours are exact.

The examples and words are bounded in number, so the index fits every worker.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.common import lean, terms_of
from enrichkit.session import stored

#: Most examples of each label that a model is fitted on.
EXAMPLES = 10_000
#: Bytes of a word that tell it from others.
STEM = 5
#: A word is frequent in a text if it occurs twice, and once in so many words.
FREQUENT = 200
#: Most words that vectors are made of.
WORDS = 1_000
#: Least odds of a telling word among toxic examples, as a multiple of those of all words.
LEAST_ODDS = 30.0
#: Least likelihood-ratio statistic of a word; chance exceeds it once in some billion words.
LEAST_RATIO = 40.0
#: Examples that vote on a text.
NEIGHBOURS = 15
#: Votes of the base rate.
BASE_VOTES = 1.0
_BLOCK = 64


def stems_of(text: str | None) -> list[bytes]:
    """The words of a text, cut to :data:`STEM` bytes."""
    return [term[:STEM] for term in terms_of(text)]


def words_in(stems: list[bytes], wanted: Container[bytes] | None = None) -> dict[bytes, int]:
    """How often a text holds each stem, or each of those wanted; frequent ones again, with a plus sign."""
    counts = Counter(stems if wanted is None else filter(wanted.__contains__, stems))
    return counts | {stem + b"+": n for stem, n in counts.items() if n >= 2 and FREQUENT * n >= len(stems)}


class ExampleIndex:
    """An inverted index over example vectors, with the greatest weight of each word by block."""

    def __init__(self, vectors: list[dict[int, float]], words: int):
        #: Places of the examples in the order of the index: those with the same heaviest word lie together.
        self.order = sorted(range(len(vectors)), key=lambda i: (max(vectors[i], key=lambda w: (vectors[i][w], w)), i))
        self.size = len(vectors)
        self.blocks = -(-self.size // _BLOCK)
        by_word: list[list[tuple[int, float]]] = [[] for _ in range(words)]
        for at, i in enumerate(self.order):
            for word, weight in vectors[i].items():
                by_word[word].append((at, weight))
        self.places = [np.array([at for at, _ in p], np.int64) for p in by_word]
        self.weights = [np.array([weight for _, weight in p]) for p in by_word]
        self.starts = [np.searchsorted(p, np.arange(self.blocks + 1) * _BLOCK) for p in self.places]
        self.greatest = []
        for places, weights in zip(self.places, self.weights):
            greatest = np.zeros(self.blocks)
            np.maximum.at(greatest, places // _BLOCK, weights)
            self.greatest.append(greatest)

    def nearest(self, vector: dict[int, float], neighbours: int) -> list[tuple[float, int]]:
        """(cosine, example) of the most similar examples; of equals, those first in the index."""
        words = sorted(vector)
        bounds = sum((vector[w] * self.greatest[w] for w in words), np.zeros(self.blocks))
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            # Sums are rounded; a block that could hold an equal is read too.
            if bounds[block] <= 0 or len(best) == neighbours and bounds[block] * (1 + 1e-9) < -best[-1][0]:
                break
            cosines = np.zeros(_BLOCK)
            for w in words:
                part = slice(self.starts[w][block], self.starts[w][block + 1])
                cosines[self.places[w][part] - block * _BLOCK] += vector[w] * self.weights[w][part]
            best += [(-cosines[at], block * _BLOCK + at) for at in np.flatnonzero(cosines).tolist()]
            best = sorted(best)[:neighbours]
        return [(min(1.0, -cosine), self.order[at]) for cosine, at in best]


@dataclass(frozen=True)
class ToxicityModel:
    """Telling words with their rarity, the examples that hold some, and the base rates."""

    words: dict[bytes, int]
    stems: frozenset[bytes]
    rarity: np.ndarray
    index: ExampleIndex | None
    ids: list
    toxic: np.ndarray
    #: How many labelled documents an example of each label stands for.
    stands_for: tuple[float, float]
    #: Share of toxic documents among all that are labelled, and among those without a telling word.
    base_rate: float
    plain_rate: float

    def vector(self, counts: dict[bytes, int]) -> dict[int, float]:
        """The unit vector of a text; empty if it holds no telling word."""
        found = {self.words[word]: n for word, n in counts.items() if word in self.words}
        weights = {i: (1 + math.log(found[i])) * self.rarity[i] for i in sorted(found)}
        length = math.sqrt(sum(weight**2 for weight in weights.values()))
        return {i: weight / length for i, weight in weights.items()}

    def score(self, text: str | None, neighbours: int) -> tuple[float, list[tuple[float, int]]]:
        """The probability that a text is toxic, and the examples that say so."""
        vector = self.vector(words_in(stems_of(text), self.stems))
        if not vector or self.index is None:
            return self.plain_rate, []
        nearest = self.index.nearest(vector, neighbours)
        votes = [(cosine * self.stands_for[int(self.toxic[i])], self.toxic[i]) for cosine, i in nearest]
        total = BASE_VOTES + sum(vote for vote, _ in votes)
        return float((BASE_VOTES * self.base_rate + sum(vote for vote, toxic in votes if toxic)) / total), nearest


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each example, each with one of those before it."""
    for batch in batches:
        words, before, toxic = [], [], []
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            stems = stems_of(text.as_py())
            previous = dict(zip(stems, [b"", *stems]))
            found = words_in(stems)
            words += found
            before += [previous[word.removesuffix(b"+")] for word in found]
            toxic += [label] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(before, pa.binary()), pa.array(toxic, pa.int32())], names=["word", "before", "toxic"])


def telling_words(examples: DataFrame, *, words: int = WORDS, least_odds: float = LEAST_ODDS, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Words (``word``) that the toxic among the examples (``text``, ``toxic``) use far more often.

    The ``words`` with the highest likelihood ratio, ``least_ratio`` at least.
    """
    pairs = examples.select("text", "toxic").mapInArrow(lean(_word_batches), "word binary, before binary, toxic int")
    used = pairs.distinct().groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    used = stored(used.where("a + b >= 5"), "words")
    total = used.agg(F.coalesce(F.sum("a"), F.lit(0)), F.coalesce(F.sum("b"), F.lit(0))).first()
    share = total[0] / max(1, sum(total))

    def part(n: str, expected: Column) -> Column:
        return F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / expected)).otherwise(0.0)

    both = F.col("a") + F.col("b")
    ratio = 2 * (part("a", both * max(share, 1e-12)) + part("b", both * max(1 - share, 1e-12)))
    telling = (F.col("a") * (1 - share) >= least_odds * share * F.col("b")) & (F.col("ratio") >= least_ratio)
    return used.withColumn("ratio", ratio).where(telling).orderBy(F.desc("ratio"), "word").limit(words).select("word")


def fit(docs: DataFrame, labels: DataFrame, *, examples: int = EXAMPLES, words: int = WORDS, least_odds: float = LEAST_ODDS,
        least_ratio: float = LEAST_RATIO, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on labelled documents.

    At most ``examples`` of each label are used, chosen by a hash of their id, and
    ``words`` words; both bound what the driver and the workers hold.  ``labels`` has
    the documents' ids and 1 for toxic, 0 for not.  Labels without an id, a value or a
    document have no effect; a document that has both labels counts as toxic.  Without
    any labels every text scores 0.5.
    """
    marked = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    marked = marked.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    of_label = {row.toxic: row.n for row in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = marked.where("toxic = 1").orderBy(*by_hash).limit(examples).union(marked.where("toxic = 0").orderBy(*by_hash).limit(examples))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # One text stands for repeated ids, so they cannot multiply the examples.
    known = stored(texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), "examples")

    telling = telling_words(known, words=words, least_odds=least_odds, least_ratio=least_ratio)
    listed = {bytes(row.word): i for i, row in enumerate(telling.collect())}
    wanted = frozenset(word.removesuffix(b"+") for word in listed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.binary(), pa.int32())
        for batch in batches:
            found = [words_in(stems_of(text.as_py()), wanted) for text in batch.column(1)]
            held = [[(word, n) for word, n in counts.items() if word in listed] for counts in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(held, kind)], names=["doc_id", "toxic", "words"])

    id_type = known.schema["doc_id"].dataType.simpleString()
    counted = known.select("doc_id", "text", "toxic").mapInArrow(lean(count), f"doc_id {id_type}, toxic int, words map<binary, int>")
    examples_of = [(row.doc_id, row.toxic, {bytes(word): n for word, n in row.words.items()}) for row in counted.orderBy("doc_id").collect()]
    held = Counter(word for _, _, found in examples_of for word in found)
    rarity = np.array([1 + math.log((1 + len(examples_of)) / (1 + held[word])) for word in listed])
    sampled = Counter(label for _, label, _ in examples_of)
    stands_for = tuple(of_label.get(label, 0) / max(1, sampled[label]) for label in (0, 1))

    def toxic_share(labels_of: list[int]) -> float:
        weights = [stands_for[label] for label in labels_of]
        return (0.5 + sum(w for w, label in zip(weights, labels_of) if label)) / (1 + sum(weights))

    with_words = [example for example in examples_of if example[2]]
    model = ToxicityModel(
        words=listed, stems=wanted, rarity=rarity, index=None, ids=[doc_id for doc_id, _, _ in with_words],
        toxic=np.array([label for _, label, _ in with_words], np.int64), stands_for=stands_for,
        base_rate=toxic_share([label for _, label, _ in examples_of]),
        plain_rate=toxic_share([label for _, label, found in examples_of if not found]),
    )
    return replace(model, index=ExampleIndex([model.vector(found) for _, _, found in with_words], len(listed))) if with_words else model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, neighbours: int = NEIGHBOURS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each whole text is toxic: ``doc_id``, ``score`` and ``evidence``.

    ``evidence`` lists the examples that voted, nearest first, by ``doc_id``,
    ``similarity`` and ``toxic``.  Texts without a telling word, NULL and empty ones
    among them, get the share of toxic documents among such examples, and no evidence.
    Repeated rows are scored each, other columns are ignored, and an empty table gives
    no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = [], []
            for text in batch.column(1):
                value, nearest = model.score(text.as_py(), neighbours)
                scores.append(value)
                evidence.append([{"doc_id": model.ids[i], "similarity": cosine, "toxic": int(model.toxic[i])} for cosine, i in nearest])
            kind = pa.list_(pa.struct([("doc_id", batch.schema.field(0).type), ("similarity", pa.float64()), ("toxic", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, kind)], names=["doc_id", "score", "evidence"])

    return rows.mapInArrow(lean(score), f"doc_id {id_type}, score double, evidence array<struct<doc_id: {id_type}, similarity: double, toxic: int>>")
