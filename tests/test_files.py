"""Sources and sinks: CSV extracts, manifests and dataset replacement."""

from __future__ import annotations

import csv
import os
import random
from collections import Counter

import pytest

from enrichkit.sources.files import (
    ManifestError,
    bind_manifest,
    current_version,
    manifest_lines,
    read_csv,
    read_table,
    superseded_versions,
    write_csv_extract,
    write_table,
)

# Values chosen to stress quoting: commas, quotes, line breaks, padding, the text NULL.
ODD_VALUES = [
    ("a,b", 'say "hi"', "line\nbreak"),
    ("  padded  ", "NULL", " nbsp"),
    ("|pipe|", None, "tab\t"),
    ("plain", "x", None),
    ("plain", "x", None),
]


def test_csv_extract_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ODD_VALUES, "c1 string, c2 string, c3 string")
    path = os.path.join(scratch_dir, "extract.csv")
    write_csv_extract(df, path)
    back = read_csv(spark, path)
    assert back.columns == ["c1", "c2", "c3"]
    assert Counter(tuple(r) for r in back.collect()) == Counter(ODD_VALUES)


def test_written_extracts_are_compressed_in_files_of_few_rows(spark, scratch_dir):
    df = spark.createDataFrame(ODD_VALUES, "c1 string, c2 string, c3 string").coalesce(1)
    path = os.path.join(scratch_dir, "extract.csv")
    write_csv_extract(df, path, file_rows=2)
    assert len([name for name in os.listdir(path) if name.endswith(".csv.gz")]) == 3
    for split_bytes in (0, 1 << 20):
        assert Counter(tuple(r) for r in read_csv(spark, path, split_bytes=split_bytes).collect()) == Counter(ODD_VALUES)


def test_read_csv_short_and_long_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "short.csv")
    with open(path, "w") as fh:
        fh.write('a,b,c\n1,2\n4,5,6,7\n"x, y",,"z"""\n')
    rows = [tuple(r) for r in read_csv(spark, path).collect()]
    assert Counter(rows) == Counter([("1", "2", None), ("4", "5", "6"), ("x, y", None, 'z"')])


@pytest.mark.parametrize("fmt", ["parquet", "text", "csv"])
def test_write_table_replaces(spark, scratch_dir, fmt):
    path = os.path.join(scratch_dir, "out")
    write_table(spark.createDataFrame([("old",), ("older",)], "record string"), path, fmt)
    records = [("a,b",), ('q"uote',), ("x|y",), ("  pad ",), ("same",), ("same",)]
    write_table(spark.createDataFrame(records, "record string"), path, fmt)
    back = read_table(spark, path, fmt)
    assert Counter(r["record"] for r in back.collect()) == Counter(r[0] for r in records)


def test_manifest_rules(spark, scratch_dir):
    path = os.path.join(scratch_dir, "manifest.txt")
    with open(path, "w") as fh:
        fh.write("\n  a.csv \n\nb.csv\nc.csv\n")
    lines = manifest_lines(spark, path)
    assert lines == ["a.csv", "b.csv", "c.csv"]
    assert bind_manifest(lines, ["x", "y"], "/base/") == {"x": "/base/a.csv", "y": "/base/b.csv"}
    with pytest.raises(ManifestError, match="3 extract"):
        bind_manifest(lines, ["r1", "r2", "r3", "r4"], "/base")


def failing(df):
    """The rows of ``df`` from a task that fails after the first."""

    def rows(batches):
        yield from batches
        raise RuntimeError("lost")

    return df.mapInArrow(rows, df.schema)


@pytest.mark.parametrize("fmt", ["parquet", "text", "csv"])
def test_failed_write_leaves_the_previous_records(spark, scratch_dir, fmt):
    path = os.path.join(scratch_dir, "out")
    good = spark.createDataFrame([("a",), ("b",), ("c",)], "record string")
    first = write_table(good, path, fmt)
    with pytest.raises(Exception, match="lost"):
        write_table(failing(good), path, fmt)
    assert sorted(r.record for r in read_table(spark, path, fmt).collect()) == ["a", "b", "c"]
    assert current_version(spark, path) == first and superseded_versions(spark, path) == []
    assert len([name for name in os.listdir(path) if name.startswith("version-")]) == 1


def test_output_can_be_rewritten_from_itself(spark, scratch_dir):
    path = os.path.join(scratch_dir, "out")
    first = write_table(spark.createDataFrame([("a",), ("b",)], "record string"), path)
    opened = read_table(spark, path)
    for _ in range(10):  # versions are numbered, not sorted as text
        last = write_table(read_table(spark, path).union(spark.createDataFrame([("c",)], "record string")), path)
    assert read_table(spark, path).count() == 12 and opened.count() == 2
    assert current_version(spark, path) == last and superseded_versions(spark, path)[0] == first


def test_files_written_by_others_are_read_as_they_are(spark, scratch_dir):
    path = os.path.join(scratch_dir, "plain")
    spark.createDataFrame([("a",)], "record string").write.parquet(path)
    assert read_table(spark, path).count() == 1
    write_table(spark.createDataFrame([("b",), ("c",)], "record string"), path)
    assert sorted(r.record for r in read_table(spark, path).collect()) == ["b", "c"]


def test_large_extract_is_split_inside_quoted_values(spark, scratch_dir):
    """Values made up to hold line breaks, quotes and separators, some longer than a split."""
    draw = random.Random(1)
    for number, line_end in enumerate(("\n", "\r\n", "\n")):
        with open(os.path.join(scratch_dir, f"part{number}.csv"), "w", newline="") as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerow(["a", "b c", "d`e"])
            for i in range(300):
                long = "several\nlines\n\n" * draw.choice((1, 1, 1, 90))
                writer.writerow([draw.choice(("x" * draw.randrange(1, 9), long, 'q"uo"te', "NULL", " pad ", "é,ü", "cr\r\nlf")), i, draw.choice(("", '"', "t\t", "\n", "|"))])
    whole = read_csv(spark, scratch_dir)
    settings = {"spark.sql.files.maxPartitionBytes": "900", "spark.sql.files.openCostInBytes": "10"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        split = read_csv(spark, scratch_dir, split_bytes=0)
        assert split.columns == whole.columns
        assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 30
        assert Counter(map(tuple, split.collect())) == Counter(map(tuple, whole.collect()))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
