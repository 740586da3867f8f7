"""Keeping the current contact per organisation up to date from a contact stream.

The greatest name per key is a semilattice: merging partial maxima in any
order, any number of times, gives the same result.  The stream therefore
needs no state store.  Each micro-batch filters the valid contacts, reduces
them to one row per key and writes that partial result under its batch id.
Late rows need no watermark (every row counts, however late), repeated rows
change nothing, and so does the second partial result of a batch replayed after a
restart: nothing is lost or counted twice.

From time to time a batch merges the result table with the partial results since
then to a new result table, one row per key.  It does so once these hold half as many bytes
as the table, so a row is rewritten a few times however long the stream runs, or once there
are many of them.  Readers take the newest table and the few partial results
after it: what they read follows the number of keys, not of batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from enrichkit.operators.rows import group_max, key_guard, valid_at
from enrichkit.plans.party import conform_role
from enrichkit.plans.schema import DEFAULT_AS_OF, ORG_KEY
from enrichkit.session import delete_folder
from enrichkit.sources.files import folder_bytes, folder_names

RESULT_SCHEMA = "org_class string, org_id string, contact_name string"

# A partial result holds one batch; a merged one all batches up to its number.
_PARTIAL, _MERGED = "batch-", "merged-"


def current_contact_updates(contacts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per key, the greatest valid contact name among ``contacts`` (a batch or a micro-batch)."""
    valid = valid_at(key_guard(contacts, "org_class"), "valid_from", "valid_to", as_of)
    return group_max(valid.select(*ORG_KEY, "contact_name"), list(ORG_KEY), "contact_name")


def start_current_contacts(
    contact_stream: DataFrame,
    result_path: str,
    checkpoint_path: str,
    as_of: str = DEFAULT_AS_OF,
    available_now: bool = True,
    processing_time: str | None = None,
    max_partials: int = 64,
) -> StreamingQuery:
    """Start the stream that maintains the current contacts under ``result_path``.

    ``contact_stream`` is a streaming DataFrame of contact rows.  Progress is
    saved in ``checkpoint_path``; restarting with the same checkpoint resumes
    after the last committed batch.  Readers find at most ``max_partials`` partial
    results beside the merged table.  The stream deletes what it has merged one merge
    later, so a reader has that long to finish; what an earlier, stopped stream wrote
    stays, and no reader opens it.
    """
    root = result_path.rstrip("/")
    written: list[str] = []
    merged_before: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partial = _new_folder(root, _PARTIAL, batch_id)
        current_contact_updates(batch, as_of).write.parquet(partial)
        written.append(partial)
        table, partials = _current_folders(spark, root)
        size = folder_bytes(spark, table) if table else 0
        if not partials or len(partials) < max_partials and 2 * sum(folder_bytes(spark, path) for path in partials) < size:
            return
        merged = _new_folder(root, _MERGED, batch_id)
        _merge(spark, [table, *partials] if table else partials).write.parquet(merged)
        for path in merged_before:
            delete_folder(spark, path)
        merged_before[:] = written
        written[:] = [merged]

    contact_stream = conform_role(contact_stream, "point_of_contact")
    writer = contact_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _new_folder(root: str, kind: str, batch_id: int) -> str:
    return f"{root}/{kind}{batch_id}-{uuid.uuid4().hex}"


def _current_folders(spark: SparkSession, root: str) -> tuple[str | None, list[str]]:
    """The newest complete merged table, if any, and the partial results of later batches."""
    names = folder_names(spark, root)

    def numbered(kind: str) -> list[tuple[int, str]]:
        found = [name for name in names if name.startswith(kind)]
        return sorted(((int(name.split("-")[1]), f"{root}/{name}") for name in found), reverse=True)

    # Spark adds this file when all rows are written, so a merge that was cut off does not count.
    complete = ((number, path) for number, path in numbered(_MERGED) if "_SUCCESS" in folder_names(spark, path))
    last, table = next(complete, (-1, None))
    return table, [path for number, path in numbered(_PARTIAL) if number > last]


def _merge(spark: SparkSession, folders: list[str]) -> DataFrame:
    return group_max(spark.read.schema(RESULT_SCHEMA).parquet(*folders), list(ORG_KEY), "contact_name")


def read_current_contacts(spark: SparkSession, result_path: str) -> DataFrame:
    """The current contact per key: the merged table, raised by the partial results since then."""
    table, partials = _current_folders(spark, result_path.rstrip("/"))
    if partials:
        return _merge(spark, [table, *partials] if table else partials)
    if table:
        return spark.read.schema(RESULT_SCHEMA).parquet(table)
    return spark.createDataFrame([], RESULT_SCHEMA)
