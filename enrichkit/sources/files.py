"""Reading extracts and manifests, and replacing output datasets.

Extracts are header CSV files read without type inference: every column is
a nullable string, an empty unquoted field is NULL, and the four letters
``NULL`` stay text.  Values keep their leading and trailing spaces.  Quoting
follows the common standard (``"`` quotes, doubled inside a value), and a
quoted value may span lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.session import delete_folder
from enrichkit.sources.split_csv import read_split_csv

FORMATS = ("parquet", "text", "csv")

# Options for reading and writing extracts as standard CSV without trimming.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ManifestError(ValueError):
    """The manifest does not name enough extracts."""


#: Bytes of an extract beyond which its files are split into many tasks.
SPLIT_BYTES = 128 << 20


def read_csv(spark: SparkSession, path: str, multiline: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read a header CSV extract with every column as nullable text.

    ``multiline`` allows quoted values to hold line breaks.  Spark's own reader then
    takes a file as one task, so an extract of more than ``split_bytes`` is read by
    :func:`~enrichkit.sources.split_csv.read_split_csv`, which splits files and gives
    the same rows.  With ``multiline=False`` files are split too, but line breaks inside
    values are not supported.
    """
    whole = (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if multiline and folder_bytes(spark, path) > split_bytes:
        return read_split_csv(spark, path, whole.columns, CSV_OPTIONS)
    return whole


def _storage(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as it takes it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at a path."""
    storage, location = _storage(spark, path)
    return storage.exists(location)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    storage, location = _storage(spark, path)
    return [status.getPath().getName() for status in storage.listStatus(location)] if storage.exists(location) else []


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files in a folder."""
    storage, location = _storage(spark, path)
    return storage.getContentSummary(location).getLength()


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of the files at a path, which tell whether it is still the same."""
    storage, location = _storage(spark, path)
    return sorted((status.getPath().getName(), status.getLen(), status.getModificationTime()) for status in storage.listStatus(location))


#: Rows of each file of a written extract: compressed files cannot be split, so an extract is read in a task for each.
EXTRACT_FILE_ROWS = 1_000_000


def write_csv_extract(df: DataFrame, path: str, file_rows: int = EXTRACT_FILE_ROWS) -> None:
    """Write a table as a header CSV extract that :func:`read_csv` reads back.

    The files are compressed with gzip, and hold at most ``file_rows`` rows each.
    """
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS).option("header", "true")
    writer.option("compression", "gzip").option("maxRecordsPerFile", file_rows).csv(path)


def manifest_lines(spark: SparkSession, manifest: str) -> list[str]:
    """The manifest's lines, trimmed, without blank lines, in file order.

    The manifest is read as one whole-text row so line order is kept; it is
    the only data the job brings to the driver, and it is a few lines long.
    """
    row = spark.read.text(manifest, wholetext=True).first()
    text = row[0] if row is not None else ""
    return [line.strip() for line in text.splitlines() if line.strip()]


def bind_manifest(lines: Sequence[str], roles: Sequence[str], base: str) -> dict[str, str]:
    """Map each role to ``base/line`` by position; extra lines are ignored."""
    if len(lines) < len(roles):
        raise ManifestError(
            f"manifest names {len(lines)} extract(s) but {len(roles)} are required ({', '.join(roles)})"
        )
    base = base.rstrip("/")
    return {role: f"{base}/{line}" for role, line in zip(roles, lines)}


EXTRACT_FORMATS = ("csv", "parquet")


def read_extract(spark: SparkSession, path: str, fmt: str = "csv", multiline: bool = True) -> DataFrame:
    """Read one extract: header CSV (all text) or Parquet (columnar, for large deliveries)."""
    if fmt == "csv":
        return read_csv(spark, path, multiline)
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"extract format must be one of {EXTRACT_FORMATS}, not {fmt!r}")


def load_manifest(
    spark: SparkSession, base: str, manifest: str, roles: Sequence[str], multiline: bool = True, fmt: str = "csv"
) -> dict[str, DataFrame]:
    """Read the extracts a manifest names and bind them to ``roles`` by line position.

    Extracts are header CSV files by default; ``fmt='parquet'`` reads columnar
    extracts, which split into many tasks and let the scans read only the
    columns the job uses.
    """
    paths = bind_manifest(manifest_lines(spark, manifest), roles, base)
    return {role: read_extract(spark, path, fmt, multiline) for role, path in paths.items()}


def manifest_summary(
    spark: SparkSession, base: str, manifest: str, roles: Sequence[str], fmt: str = "csv"
) -> DataFrame:
    """One row per bound role: role, role_no, path and the extract's data row count.

    The counts are computed by one distributed job over all extracts (each
    extract's rows are tagged with its role and counted in a single
    aggregation), not by a driver-side loop of jobs.
    """
    paths = bind_manifest(manifest_lines(spark, manifest), roles, base)
    tagged = None
    for role, path in paths.items():
        part = read_extract(spark, path, fmt).select(F.lit(role).alias("role")).groupBy("role").count()
        tagged = part if tagged is None else tagged.unionByName(part)
    meta = spark.createDataFrame(
        [(role, number, path) for number, (role, path) in enumerate(paths.items(), start=1)],
        "role string, role_no int, path string",
    )
    counts = tagged.withColumnRenamed("count", "row_count")
    return (
        meta.join(counts, "role", "left")
        .select("role", "role_no", "path", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))
    )


# Versions of an output lie in folders of their own; a marker file names each that was completed.
_VERSION, _MARKER = "version-", "_complete-"


def _markers(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Number and folder of the completed versions of an output, oldest first."""
    names = folder_names(spark, path)
    parts = [name.removeprefix(_MARKER).split("-", 1) for name in names if name.startswith(_MARKER)]
    return sorted((int(number), f"{path.rstrip('/')}/{_VERSION}{version}") for number, version in parts)


def current_version(spark: SparkSession, path: str) -> str:
    """The folder with the current content of an output written by :func:`write_table`.

    For readers other than :func:`read_table`.  A folder without versions is its own.
    """
    versions = _markers(spark, path)
    return versions[-1][1] if versions else path


def superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier versions, oldest first, for the job that decides how long to keep them."""
    return [folder for _, folder in _markers(spark, path)[:-1]]


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the dataset at ``path`` with ``df`` in ``fmt`` (parquet, text or csv).

    The rows go into a new version folder, and a marker file then makes it the current
    one in a single step.  Until that step readers see the earlier content, and after a
    failed write they still do; ``df`` may even read from ``path``.  Earlier versions stay
    for readers that have opened them (see :func:`superseded_versions`).  Returns the
    folder of the new version.

    ``parquet`` is compressed with zstd.  ``text`` needs one string column and writes one value per line; ``csv`` writes no
    header and quotes a value only when it holds a comma, quote or line break.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    spark, version = df.sparkSession, uuid.uuid4().hex
    folder = f"{path.rstrip('/')}/{_VERSION}{version}"
    writer = df.write
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS).option("header", "false")
    if fmt == "text":
        writer = writer.option("lineSep", "\n")
    try:
        writer.format(fmt).save(folder)
    except Exception:
        delete_folder(spark, folder)
        raise
    versions = _markers(spark, path)
    _mark(spark, path, versions[-1][0] + 1 if versions else 1, version)
    return folder


def _mark(spark: SparkSession, path: str, number: int, version: str) -> None:
    """Make a version the current one; of two writers at once, the one that marks last counts."""
    storage, location = _storage(spark, f"{path.rstrip('/')}/{_MARKER}{number}-{version}")
    storage.create(location, False).close()


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: str = "record string") -> DataFrame:
    """Read back the current content of a dataset written by :func:`write_table`."""
    path = current_version(spark, path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", schema.split()[0])
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS).option("header", "false").option("multiLine", "true").schema(
            schema
        ).csv(path)
    raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
