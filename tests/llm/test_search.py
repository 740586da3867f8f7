import math
import random
import re
from collections import Counter

import numpy as np

from enrichkit.llm import search
from tests.llm.corpus import documents, mixed_texts, table_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, results):
    """Scores of all documents for all items, by definition."""
    counted = [(i, Counter(words), len(words)) for i, text in docs if (words := terms(text))]
    n_docs, all_terms = len(counted), sum(n for _, _, n in counted)
    holding = Counter(t for _, counts, _ in counted for t in counts)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    ranked = []
    for item, text in items:
        scores = []
        for i, counts, n in counted:
            size = 50 + (50 * n * n_docs) // all_terms
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 20 * size)) for t in set(terms(text)) if t in counts)
            if score > 0:
                scores.append((-score, i is None, i))
        ranked += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:results], 1)]
    return Counter(ranked)


def found(df):
    return Counter(tuple(row) for row in df.select("item_id", "rank", "doc_id", "score").collect())


def test_equals_brute_force(spark):
    docs = mixed_texts()
    docs += [(i, text) for i, text in docs[:30]] + [(None, docs[5][1]), (20_000, docs[5][1].upper())]
    items = [(i, text) for i, text in enumerate(t for _, t in table_texts("sf0.01")[:40])] + [(90, None), (91, ""), (92, "naïve CAFÉ 🙂 zzz"), (None, docs[5][1])]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in items], "item_id long, text string, doc_id long, rank int")
    for results in (5, 50):
        got = found(search.rank_documents(documents(spark, docs).repartition(5), table, results=results))
        assert got == brute_force(docs, items, results)


def test_passes_over_blocks_of_items_and_starts_from_the_longest(spark, monkeypatch):
    monkeypatch.setattr(search, "ITEMS", 3)
    monkeypatch.setattr(search, "FIRST_VECTORS", 20)
    docs = table_texts()
    items = [(i, text[:300]) for i, text in docs[:7]]
    got = found(search.rank_documents(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"), results=3))
    assert got == brute_force(docs, items, 3)


def test_items_with_one_id_are_one_item(spark):
    docs = [(1, "red fox"), (2, "blue fox"), (3, "green")]
    items = spark.createDataFrame([(7, "red"), (7, "blue"), (7, "red")], "item_id long, text string")
    assert found(search.rank_documents(documents(spark, docs), items)) == brute_force(docs, [(7, "red blue")], 50)


def test_empty_tables(spark):
    docs, items = documents(spark, [(1, "some text")]), spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0


def test_most_documents_are_ruled_out_unscored():
    """A few documents that hold an item's rare terms spare the search all others."""
    draw = random.Random(5)
    items = search.Items.of_texts([(0, " ".join(f"rare{i}" for i in range(20)) + " the of and")])
    weights = np.array([9000] * 20 + [50] * 3)
    searcher = search.Searcher(items, weights, {}, results=10)
    for bucket in range(20):
        rows = [sorted(draw.sample(range(20), 12)) if bucket == 0 and i < 15 else [20, 21, 22] for i in range(100)]
        ends = np.cumsum([0, *map(len, rows)])
        held = np.concatenate([np.array(r) for r in rows])
        scores = weights[held] * 500_000
        lengths = np.sqrt(np.add.reduceat((scores / np.sqrt(weights[held])) ** 2, ends[:-1]))
        searcher.search(np.arange(100) + 100 * bucket, lengths, held, scores, ends)
    assert len(searcher.found[0][0]) == 10 and searcher.scored < 200
