"""Token counts of documents from a cache of counts by content.

A count depends only on a text and a tokenizer.  The cache is a table of counts
by the digests of both, so that a text is encoded once, however often it occurs
and however often documents are counted again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm.tokens import text_tokenizer

CACHE_SCHEMA = "tokenizer binary, content binary, n_tokens long"


def _count_batches(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encode = text_tokenizer(tokenizer).ids
    for batch in batches:
        counts = [len(encode(text.as_py())) // 4 for text in batch.column("content_text")]
        yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], names=["content", "n_tokens"])


def tokenizer_digest(path: str) -> bytes:
    """The digest of a tokenizer file, which stands for its version."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).digest()


def cached_counts(spark: SparkSession, cache: str, version: bytes) -> DataFrame:
    """Stored counts (``content``, ``n_tokens``) of one tokenizer; none when the cache does not exist yet."""
    try:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        table = spark.createDataFrame([], CACHE_SCHEMA)
    return table.where(F.col("tokenizer") == F.lit(version)).select("content", "n_tokens")


def without_nulls(text: Column) -> Column:
    """The content that byte-level tokenizers see: the text itself, and an empty one for NULL."""
    return F.coalesce(text, F.lit(""))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, *, id_col: str = "doc_id", text_col: str = "text",
                 normalise: Callable[[Column], Column] = without_nulls) -> DataFrame:
    """Count each document's tokens, encoding only texts that the cache does not hold.

    ``tokenizer`` is the path of a tokenizer file that every executor can open
    and ``cache`` the folder of the counts, which one job at a time may extend.
    ``normalise`` may map texts together only if the tokenizer gives them the same
    count.  Returns ``doc_id``, ``n_bytes`` (UTF-8 bytes of the text) and
    ``n_tokens``.  NULL texts count as empty, repeated rows are returned as often
    as they occur, other columns are ignored, and an empty table gives no rows.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    content = normalise(F.col(text_col))
    # Copies of a text meet within a task first, so a text with many copies is not shuffled as often.
    distinct = docs.select(F.unhex(F.sha2(content, 256)).alias("content"), content.alias("content_text")).dropDuplicates(["content"])
    misses = distinct.join(cached_counts(spark, cache, version), "content", "left_anti")
    counted = misses.mapInArrow(lambda batches: _count_batches(batches, tokenizer), "content binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)

    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(content, 256)).alias("content"),
    )
    return rows.join(cached_counts(spark, cache, version), "content").select("doc_id", "n_bytes", "n_tokens")
