"""Turn the raw ``documents`` table into packed training sequences.

The stages run one after another, each over everything the one before it kept.  A
stage's result is stored as Parquet in the folder that all executors share and
read again, so a lost executor never costs more than the stage at hand.

    run(spark, "/shared/tables")
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm import credentials, near_duplicates, packing, passages, quality
from enrichkit.llm.common import ROW, numbered
from enrichkit.session import discard, stored


def _as_one(docs: DataFrame) -> DataFrame:
    """The rows as a single column, ``document``, so that no name of theirs can clash with another."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; cutoffs spare those labelled as good."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    measures = stored(quality.measure(docs.select("doc_id", "text", "lang"), keep=("lang",)), "measures")
    cutoffs = stored(quality.safe_cutoffs(measures, labels, stratum="lang"), "cutoffs")
    discard(measures)
    # Measuring the texts again costs less than a join of the measures with them.
    rows = _as_one(docs).select("document", "document.doc_id", "document.text", "document.lang")
    judged = quality.apply_cutoffs(quality.measure(rows, keep=("lang", "document")), cutoffs, stratum="lang")
    # A plain filter would move below the measures and repeat them for each of its terms; one on a generated column stays.
    passed = judged.select("document", F.explode_outer(F.when(F.col("kept"), F.array(F.lit(True)))).alias("passed"))
    return passed.where("passed").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the first with the least id, of each group of near-duplicates."""
    rows = numbered(_as_one(docs))
    kept = near_duplicates.group_near_duplicates(rows.select("document.doc_id", "document.text", ROW), row_col=ROW).where("kept").select(ROW)
    return rows.join(kept, ROW, "left_semi").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier; a document of which nothing is left goes."""
    rows = numbered(_as_one(docs))
    cut = passages.remove_repeats(rows.select("document.doc_id", "document.text", ROW), whole_characters=True, row_col=ROW)
    left = cut.where(F.length("kept") > 0).select(ROW, F.col("kept").cast("string").alias("left"))
    new = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    texts = rows.join(left, ROW)
    return texts.select(*(new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    clean = credentials.redact(docs, credentials.train(credentials.labelled_samples(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces that fill training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
