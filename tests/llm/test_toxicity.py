import math
import random

import duckdb
import pytest

from enrichkit.llm import toxicity
from tests.conftest import table_dir
from tests.llm.corpus import documents, odd_texts


def test_nearest_examples_equal_a_comparison_with_all():
    draw = random.Random(2)
    vectors = []
    for _ in range(700):
        raw = {w: draw.choice((1.0, 2.0, 3.5)) for w in draw.sample(range(40), draw.randrange(1, 6))}
        length = math.sqrt(sum(x * x for x in raw.values()))
        vectors.append({w: x / length for w, x in raw.items()})
    index = toxicity.ExampleIndex(vectors, 40)
    for vector in vectors[::7]:
        all_of_them = sorted((sum(x * other.get(w, 0) for w, x in vector.items()) for other in vectors), reverse=True)[:15]
        found = index.nearest(vector, 15)
        assert [cosine for cosine, _ in found] == pytest.approx(all_of_them)
        for cosine, i in found:
            assert cosine == pytest.approx(sum(x * vectors[i].get(w, 0) for w, x in vector.items()))


def invented_examples(n):
    """Texts made up for the test: every fifth holds one of three made-up insults, with changing endings."""
    draw = random.Random(1)
    rows = []
    for i in range(n):
        words = [f"w{draw.randrange(3000)}x" for _ in range(draw.randrange(20, 200))]
        if toxic := i % 5 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(("grumbo", "zankel", "blorfi")) + draw.choice(("", "s", "ng", "st")))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_finds_held_out_toxic_texts(spark):
    rows = invented_examples(1500)
    docs = documents(spark, [(i, text) for i, text, _ in rows])
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 4], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()
    truth = {i: toxic for i, _, toxic in rows}
    assert len(scored) == len(rows)
    assert all((row.score >= 0.3) == bool(truth[row.doc_id]) for row in scored)
    for row in scored:
        assert 0 <= row.score <= 1 and len(row.evidence) <= toxicity.NEIGHBOURS
        assert all(example.doc_id % 4 and truth[example.doc_id] == example.toxic for example in row.evidence)


def test_accuracy_on_held_out_documents(spark):
    folder = table_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels.where("doc_id % 4 <> 0")))
    predicted = {row.doc_id: row.score >= 0.3 for row in scored.select("doc_id", "score").collect()}
    truth = duckdb.sql(f"select doc_id, toxic from '{folder}/labels.parquet' where doc_id % 4 = 0 and toxic is not null").fetchall()
    caught = [predicted[i] for i, toxic in truth if toxic]
    spared = [not predicted[i] for i, toxic in truth if not toxic]
    assert sum(caught) >= 0.85 * len(caught) and sum(spared) >= 0.99 * len(spared)


def test_odd_rows(spark):
    rows = [(i, text) for i, text, _ in invented_examples(300)]
    docs = documents(spark, rows + [(5000 + i, t) for i, t in enumerate(odd_texts())] + [(None, "grumbo zankel blorfi"), (7, "repeated id")])
    labels = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (3, None), (99_999, 1), (10, 0), (5000, 1), (12, 7)], "doc_id long, toxic int"
    )
    model = toxicity.fit(docs, labels)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(scored) == docs.count()
    assert all(0 <= row.score <= 1 for row in scored)
    assert [row.score > 0.3 for row in scored if row.doc_id is None] == [True]
    assert not any(row.evidence for row in scored if (row.doc_id or 0) >= 5000)


def test_without_documents_or_labels(spark):
    docs = documents(spark, [(1, "a text")])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [row.score for row in toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()] == [0.5]
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0
