"""Building party records from a stream of contract roles.

Each role row yields its party records independently of other role rows
(the other extracts are held fixed during the run), so the stream is a set
of stream-static joins and needs no state.  The file sink with a checkpoint
commits every micro-batch exactly once: after a restart the stream resumes
from the last committed batch, and readers of the output folder see only
committed files.

Every micro-batch reads and shuffles the fixed extracts anew, however few roles it holds.
Streams over many files should therefore take many at a time (``maxFilesPerTrigger``).

An organisation that holds a large share of the roles would send most of a micro-batch to
one task.  Which ones do is counted once, when the stream starts, in the role table
delivered so far; the join spreads their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from enrichkit.plans.party import AS_WRITTEN, HotKeys, PartyInputs, conform_role, records_for_roles
from enrichkit.plans.schema import DEFAULT_AS_OF
from enrichkit.session import DEFAULT_SKEW, SkewSettings


def start_party_records(
    role_stream: DataFrame,
    inputs: PartyInputs,
    output_path: str,
    checkpoint_path: str,
    profile: str = AS_WRITTEN,
    as_of: str = DEFAULT_AS_OF,
    available_now: bool = True,
    processing_time: str | None = None,
    hot: HotKeys | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
) -> StreamingQuery:
    """Append the party records of arriving role rows to ``output_path`` (Parquet).

    ``hot`` names the organisations with very many roles; by default they are counted in
    the role table of ``inputs``.
    """
    hot = HotKeys.detect(inputs, skew) if hot is None else hot
    roles = conform_role(role_stream, "party_role")
    records = records_for_roles(roles, inputs, profile, as_of, hot.org, skew)
    writer = (
        records.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", output_path)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
