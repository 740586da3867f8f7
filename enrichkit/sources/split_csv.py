"""Read large CSV files in many tasks although quoted values may hold line breaks.

Spark cuts files anywhere, so a task cannot tell whether its first line starts a record
or lies inside a quoted value.  The number of quotes before it can: quotes come in
pairs, doubled ones included, so an odd number means that a value is open.  One pass
counts the quotes of each split, and sums over the splits before it settle its start.
A second pass puts lines together to records within each split.  Only the records that
cross from one split to the next, at most one for each, are joined in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_RECORDS = "file string, split long, place int, first boolean, record string"
# How a record lies to its split: inside it, reaching in from the one before, or out into the next.
_INSIDE, _REACHES_IN, _REACHES_OUT = 0, 1, 2


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files in order, with the file and the start of the split they come from."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))


def open_splits(lines: DataFrame) -> set[tuple[str, int]]:
    """The splits that start inside a quoted value."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    counts = lines.groupBy("file", "split").agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    return {(row.file, row.split) for row in counts.withColumn("before", before).where("before % 2 = 1").select("file", "split").collect()}


def _record_batches(batches: Iterator[pa.RecordBatch], opened: set[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """The records of each split, from its lines in order."""
    at, inside, first, reaching_in = None, False, False, False
    held: list[str] = []

    def batch(file: str, split: int, place: int, header: list[bool], records: list[str] | pa.Array) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays(
            [pa.array([file] * n, pa.string()), pa.array([split] * n, pa.int64()), pa.array([place] * n, pa.int32()), pa.array(header, pa.bool_()),
             pa.array(records, pa.string())],
            names=["file", "split", "place", "first", "record"],
        )

    def rest() -> Iterator[pa.RecordBatch]:
        """What is open at the end of a split goes on in the next."""
        if held:
            yield batch(*at, _REACHES_IN if reaching_in else _REACHES_OUT, [first], ["\n".join(held)])

    for lines in batches:
        keys = list(zip(lines.column(1).to_pylist(), lines.column(2).to_pylist()))
        starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if keys[start] != at:
                yield from rest()
                at, held = keys[start], []
                inside = reaching_in = at in opened
                first = at[1] == 0
            values = lines.column(0).slice(start, end - start)
            odd = pc.count_substring(values, '"').to_numpy() % 2
            opens = (inside + np.cumsum(odd) - odd) % 2 == 1  # lines that start inside a value
            whole = np.flatnonzero(~opens & (odd == 0))
            header = np.zeros(len(whole), bool)
            if first and not inside and len(whole) and whole[0] == 0:
                header[0], first = True, False
            yield batch(*at, _INSIDE, header.tolist(), values.take(pa.array(whole)))
            for i in np.flatnonzero(opens | (odd == 1)).tolist():
                held.append(values[i].as_py())
                if opens[i] and odd[i]:
                    yield batch(*at, _REACHES_IN if reaching_in else _INSIDE, [first], ["\n".join(held)])
                    held, reaching_in, first = [], False, False
            inside = bool((inside + odd.sum()) % 2)
    if at is not None:
        yield from rest()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text: ``record``, and ``first`` for the first of a file."""
    lines = _lines(spark, path)
    opened = open_splits(lines)
    records = lines.mapInArrow(lambda batches: _record_batches(batches, opened), _RECORDS)
    if not opened:
        return records.select("first", "record")
    # The parts of one record follow each other; the one that reaches out of its split comes first.
    parts = records.where(F.col("place") != _INSIDE)
    order = Window.partitionBy("file").orderBy("split", "place")
    numbered = parts.withColumn("number", F.count(F.when(F.col("place") == _REACHES_OUT, True)).over(order))
    joined = numbered.groupBy("file", "number").agg(
        F.max("first").alias("first"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("split", "record"))), lambda p: p["record"]), "\n").alias("record")
    )
    return records.where(F.col("place") == _INSIDE).select("first", "record").union(joined.select("first", "record"))


def read_split_csv(spark: SparkSession, path: str, columns: Sequence[str], options: Mapping[str, str]) -> DataFrame:
    """Read CSV files with a header each into text columns.

    Values that hold a quote must be quoted, as the CSV standard asks for.
    """
    # In files whose lines end with two characters, line breaks inside values read as one, as Spark's own reader has it.
    plain = F.regexp_replace(F.replace("record", F.lit("\r\n"), F.lit("\n")), "\r$", "")
    text = F.when(F.endswith("record", F.lit("\r")), plain).otherwise(F.col("record"))
    records = read_records(spark, path).where(~F.col("first")).select(text.alias("record"))
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in columns)
    return records.where("record <> ''").select(F.from_csv("record", schema, dict(options)).alias("row")).select("row.*")
