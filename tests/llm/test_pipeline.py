import os

from pyspark.sql import functions as F

import corpus_pipeline
from enrichkit.session import stored
from tests.conftest import table_dir
from tests.llm.corpus import documents


def test_stages_keep_clean_documents_and_columns(spark):
    folder = table_dir("sf0.01")
    docs = first = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stored(stage(spark, docs, folder), "stage")
        assert docs.schema.names == first.schema.names and docs.dtypes == first.dtypes
        assert 0.75 * before < docs.count() <= before
        assert docs.where(F.col("n_chars") != F.length("text")).isEmpty()
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("quality = 1")
    good = first.join(labels, "doc_id", "left_semi")
    assert docs.join(good, "doc_id", "left_semi").count() > 0.85 * good.select("text").distinct().count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_repeated_rows_leave_one_copy(spark):
    long, short = " ".join(f"number{i * i}" for i in range(60)), "a text of ten or more words that is still quite short"
    docs = documents(spark, [(1, long), (1, long), (2, short), (2, short)])
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, table_dir("odd")), "stage")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(1, long), (2, short)]
    docs = documents(spark, [(1, long), (1, long), (2, short), (2, short)])
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, table_dir("odd"))
    assert sorted((r.doc_id, r.text) for r in cut.collect()) == [(1, long), (2, short), (2, short)]


def test_each_stage_keeps_rows_without_id(spark):
    texts = [" ".join(f"{word}{i * i}" for i in range(40)) for word in ("number", "figure", "value")]
    docs = documents(spark, [(None, texts[0]), (None, texts[1]), (4, texts[2])])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, table_dir("odd")).collect()
        assert sorted((str(r.doc_id), r.text) for r in kept) == sorted(zip(("None", "None", "4"), texts)), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, table_dir("odd"))
    assert packed.where("doc_id is null and start = 0").count() == 2


def test_empty_and_odd_tables(spark):
    for folder in ("odd", "sf0.001"):
        assert corpus_pipeline.run(spark, table_dir(folder)).count() > 0
    docs = spark.read.parquet(os.path.join(table_dir("odd"), "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, table_dir("odd"))
        assert docs.count() == 0
