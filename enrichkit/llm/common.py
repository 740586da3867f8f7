"""Helpers shared by the document operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.session import stored

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


# The column that tells rows apart.
ROW = "_row"


def numbered(rows: DataFrame) -> DataFrame:
    """Store the rows with a distinct number each, in :data:`ROW`.

    Repeated rows and rows without an id stay apart by it.  The numbers are written
    down because Spark may deal them out differently when it computes a row again.
    """
    return stored(rows.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


# Letters in lower case, digits and bytes of other characters; a space for everything else.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII in a text, as UTF-8 with A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


#: Bytes of a record batch that a worker handles at once.
BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def lean(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """A function of record batches that works on small slices and gives its memory back.

    Python workers outlive their tasks, so memory that one job's functions keep would
    add to that of the next.
    """

    def slices(batches: Batches) -> Batches:
        for batch in batches:
            rows = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, rows):
                yield batch.slice(at, rows)

    def run(batches: Batches) -> Batches:
        try:
            yield from function(slices(batches))
        finally:
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
                trim(0)

    return run
