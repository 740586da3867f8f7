"""Session settings and shared-storage helpers for enrichment jobs."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster job should run with.  Adaptive execution re-plans joins
# from runtime sizes, coalesces small shuffle partitions towards the advisory
# size and splits skewed partitions of joins whose sides are both shuffled
# (the known hot keys are salted by the plans themselves).
# Scans are cut into splits of the same size.  For inputs of many terabytes,
# also set spark.sql.shuffle.partitions high (thousands) and let adaptive
# execution coalesce it down; the partitions then fit executor memory.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_job_settings(spark: SparkSession, overrides: dict | None = None) -> None:
    """Apply :data:`JOB_SETTINGS` (plus ``overrides``) to a running session."""
    for key, value in {**JOB_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(key, value)


@dataclass(frozen=True)
class SkewSettings:
    """When a join key counts as hot and how widely its rows are spread.

    A key is hot when one side holds at least ``min_rows`` rows for it; at most
    ``max_keys`` hot keys are tracked (the most frequent ones), which bounds the
    size of the broadcast hot-key table.  Hot keys are counted on a Bernoulli
    sample of ``sample_fraction`` of the rows (a key above ``min_rows`` shows up
    thousands of times in it), so finding them shuffles a hundredth of the
    keys; a hot key taken for cold only costs speed, never correctness.  Rows
    of a hot key are spread over one salt value for each ``task_rows`` of them, at
    most ``max_width``, and the other side's rows of that key are copied once per
    salt; keys given without a count get ``buckets`` salts.  ``broadcast_rows`` bounds
    tables joined by broadcast; a table is broadcast only after a count proves
    it is under that bound.
    """

    min_rows: int = 1_000_000
    max_keys: int = 1_000
    buckets: int = 64
    broadcast_rows: int = 200_000
    sample_fraction: float = 0.01
    task_rows: int = 250_000
    max_width: int = 4_096


DEFAULT_SKEW = SkewSettings()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    Read from the session's ``spark.checkpoint.dir`` setting or the context's
    checkpoint folder; when only the setting is present it is also handed to
    the context, so ``DataFrame.checkpoint`` writes there.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's checkpoint folder.

    All executors must see the folder, so a cluster has to name one in
    ``spark.checkpoint.dir``; a session that runs in one process gets a
    temporary folder when it names none.
    """
    root = checkpoint_root(spark)
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="enrichkit-checkpoints-"))
        root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


# Where the tables lie that this process has stored, while they are in use.
_STORED: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the
    steps before the table.  Later plans read only the columns they use.
    """
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _STORED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned, once nothing will read them again.

    Other DataFrames, those derived from stored ones among them, are left alone.
    """
    for table in tables:
        if path := _STORED.pop(table, None):
            delete_folder(table.sparkSession, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process has made, on whichever storage it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
