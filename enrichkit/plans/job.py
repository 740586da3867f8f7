"""The master party job as a file-to-file batch run.

``run`` reads the seven extracts a manifest names, builds the master party
records, replaces the output dataset with them and returns the written
records together with a short preview.  The new records become the output in a
single step once they are complete; after a stopped or failed run readers still
see the previous ones.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from enrichkit.operators.shape import preview
from enrichkit.plans import party
from enrichkit.plans.schema import DEFAULT_AS_OF, ROLES
from enrichkit.session import DEFAULT_SKEW, SkewSettings, delete_folder
from enrichkit.sources.files import (
    bind_manifest,
    current_version,
    exists,
    file_states,
    load_manifest,
    manifest_lines,
    read_table,
    write_table,
)


@dataclass(frozen=True)
class RunResult:
    """What a run wrote: the records read back, a preview, and the folder that holds them."""

    records: DataFrame
    preview: list[str]
    output_path: str
    resumed_from: str | None = None


def run(
    spark: SparkSession,
    base: str,
    manifest: str,
    output_dir: str,
    output_name: str,
    profile: str = party.AS_WRITTEN,
    as_of: str = DEFAULT_AS_OF,
    fmt: str = "parquet",
    preview_rows: int = 5,
    skew: SkewSettings = DEFAULT_SKEW,
    resumable: bool = True,
    multiline: bool = True,
    extract_format: str = "csv",
) -> RunResult:
    """Run the job from a manifest of CSV extracts to ``output_dir/output_name``.

    With ``resumable`` the counted master fields, which all large joins lead to, are
    stored beside the output before the fallback repeats rows.  If the run fails later,
    the next one with the same extracts and settings starts from them, and so does a
    lost executor.  A run deletes what it has stored once its output is complete; one
    that started from stored records leaves them to the caller (``resumed_from``).

    ``multiline`` allows quoted line breaks in the extracts; extracts known to
    have none can be read with ``multiline=False`` so large files split into
    many tasks.  ``extract_format='parquet'`` reads columnar extracts instead
    of CSV.
    """
    tables = load_manifest(spark, base, manifest, ROLES, multiline, extract_format)
    inputs = party.PartyInputs.from_tables(tables)
    hot = party.HotKeys.detect(inputs, skew)
    path = f"{output_dir.rstrip('/')}/{output_name}"
    stage = f"{path}-counted-{_fingerprint(spark, base, manifest, extract_format, multiline, profile, as_of)}"
    resumed, found = current_version(spark, stage) != stage, exists(spark, stage)

    def store(counted: DataFrame) -> DataFrame:
        if not resumed:
            write_table(counted, stage)
        return read_table(spark, stage)

    fields = party.master_fields(inputs, profile, as_of, hot, skew, store=store if resumable else None)
    out = party.to_records(fields, profile)
    folder = write_table(out, path, fmt)
    if resumable and not found:
        delete_folder(spark, stage)
    written = read_table(spark, path, fmt)
    shown = [row["record"] for row in preview(written, preview_rows).collect()]
    return RunResult(records=written, preview=shown, output_path=folder, resumed_from=stage if resumable and resumed else None)


def _fingerprint(spark: SparkSession, base: str, manifest: str, *settings: object) -> str:
    """A digest of the settings and of the extracts' files, by name, size and time of change."""
    paths = bind_manifest(manifest_lines(spark, manifest), ROLES, base)
    state = [settings, *((role, file_states(spark, path)) for role, path in paths.items())]
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]
