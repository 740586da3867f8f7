"""The document operators over a folder of tables, with the settings they are run with.

Each function takes (spark, tables folder) and covers the whole ``documents`` table.
``TOKENIZER_DIR`` names the folder of tokenizer files, on the driver and on executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm import bpe, credentials, fingerprints, licenses, near_duplicates, packing, passages, quality, search, sharding, token_counts, toxicity, whitening
from enrichkit.session import shared_folder, stored

SHARDS = 24
TOKEN_LIMIT = 512
WORD_TOKENIZER_END = 1
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence that each document is or states."""
    return licenses.scan_licenses(_table(spark, sf_dir, "documents"), licenses.known_licenses(spark))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, and where they are.

    Spans read ``kind:start:end``; ``base_sha256`` covers those of a known form.
    """
    docs = _table(spark, sf_dir, "documents")
    model = credentials.train(credentials.labelled_samples(docs))
    found = credentials.find_secrets(docs, model)
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), of_kind("random"),
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's shard and place there, and its shard after one more is added."""
    tree = sharding.layout(SHARDS)
    placed = sharding.assign_shards(_table(spark, sf_dir, "documents"), tree, grown=sharding.with_own_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    compared = fingerprints.compare_with_edited(_table(spark, sf_dir, "documents"))
    return compared.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("anchors")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        "near_edited", "near_next",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document once passages that occur earlier are removed."""
    cut = passages.remove_repeats(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trip(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of each document and whether it passes rules that spare good documents."""
    measures = stored(quality.measure(_table(spark, sf_dir, "documents"), keep=("lang",)), "measures")
    judged = quality.judge(measures, _table(spark, sf_dir, "labels"), stratum="lang")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )


def token_count_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of each document, and whether it exceeds the limit of a short context.

    The counts are cached in a new folder, so each run encodes every distinct text once.
    """
    cache = shared_folder(spark, "token-counts")
    counts = token_counts.count_tokens(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which piece of which document lies where in the training sequences."""
    packed = packing.pack(_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=WORD_TOKENIZER_END)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose shingle sets are at least 85 percent alike."""
    return near_duplicates.group_near_duplicates(_table(spark, sf_dir, "documents"), similarity=85)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding on the first four principal components, with unit variance.

    ``deviation`` is NULL where it exceeds 64 bits, as it can from some ten million vectors on.
    """
    return whitening.whiten(_table(spark, sf_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, with the examples that say so.

    A quarter of the ids is held out: their labels are not used, so scores can be checked against them.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, sf_dir, "documents")
    model = toxicity.fit(docs, _table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence"
    )


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, weighted by how rare the words are."""
    return search.rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
