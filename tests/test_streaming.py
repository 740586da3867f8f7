"""The streaming stages give the batch result after a stop and a restart."""

from __future__ import annotations

import os
from collections import Counter

from enrichkit.plans import party
from enrichkit.session import SkewSettings
from enrichkit.streaming.contacts import current_contact_updates, read_current_contacts, start_current_contacts
from enrichkit.streaming.records import start_party_records

from .conftest import table_dir

CONTACT_SCHEMA = "org_class string, org_id string, contact_name string, valid_from string, valid_to string, " \
    "last_updated string"

# Made-up contact rows: late arrivals, copies, NULL names and unreadable bounds.
BATCHES = [
    [("1", "1", "Ann", "NULL", "NULL", "2020-01-02"), ("1", "2", None, "NULL", None, "2020-01-03")],
    [("1", "1", "zoe", "2019-01-01", "2030-01-01", "2019-05-01"), ("1", "1", "Ann", "NULL", "NULL", "2020-01-02")],
    [("1", "3", "Bo", "01/02/2020", "NULL", "2018-01-01"), ("0", "4", "Cy", "NULL", "NULL", "2021-01-01")],
    [("1", "2", "Al", "2021-06-01", "2021-06-01", "2015-01-01"), ("1", "1", "Zed", "NULL", "2021-05-31", "2022-01-01")],
]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_current_contacts_stream_restart(spark, scratch_dir):
    source, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    for i, batch in enumerate(BATCHES):
        spark.createDataFrame(batch, CONTACT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if i in (1, 3):
            stream = spark.readStream.schema(CONTACT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
            start_current_contacts(stream, out, ckpt).awaitTermination()
    everything = spark.createDataFrame([r for b in BATCHES for r in b], CONTACT_SCHEMA)
    expected = current_contact_updates(everything)
    assert _rows(read_current_contacts(spark, out)) == _rows(expected)
    assert _rows(expected) == Counter({("1", "1", "zoe"): 1, ("1", "2", "Al"): 1})


def test_readers_open_few_folders_however_many_batches(spark, scratch_dir):
    source, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    # Made-up contacts: every batch raises the name of one organisation and adds another one.
    rows = [[("1", "0", f"name {i:02}", "NULL", "NULL", None), ("1", str(i), "Ann", "NULL", "NULL", None)] for i in range(1, 13)]
    for batch in rows:
        spark.createDataFrame(batch, CONTACT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(CONTACT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    start_current_contacts(stream, out, ckpt, max_partials=3).awaitTermination()
    current = read_current_contacts(spark, out)
    assert _rows(current) == Counter({("1", "0", "name 12"): 1, **{("1", str(i), "Ann"): 1 for i in range(1, 13)}})
    assert len({os.path.dirname(path) for path in current.inputFiles()}) <= 3
    assert len([name for name in os.listdir(out) if name.startswith(("batch-", "merged-"))]) <= 2 * 4


def test_a_merge_that_was_cut_off_does_not_count(spark, scratch_dir):
    source, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    assert read_current_contacts(spark, out).isEmpty()
    spark.createDataFrame(BATCHES[1], CONTACT_SCHEMA).write.parquet(source)
    start_current_contacts(spark.readStream.schema(CONTACT_SCHEMA).parquet(source), out, ckpt).awaitTermination()
    os.makedirs(os.path.join(out, "merged-7-unfinished", "_temporary"))
    assert _rows(read_current_contacts(spark, out)) == Counter({("1", "1", "zoe"): 1})


def test_party_records_stream_restart(spark, scratch_dir):
    inputs = party.PartyInputs.read_parquet(spark, table_dir("sf0.001"))
    source, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    parts = inputs.party_role.randomSplit([1.0, 1.0, 1.0], seed=3)
    skew = SkewSettings(min_rows=10, sample_fraction=1.0, task_rows=5)
    assert party.HotKeys.detect(inputs, skew).org is not None
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(source)
        if i in (0, 2):
            stream = spark.readStream.schema(inputs.party_role.schema).option("maxFilesPerTrigger", 1).parquet(source)
            start_party_records(stream, inputs, out, ckpt, skew=skew).awaitTermination()
    assert _rows(spark.read.parquet(out)) == _rows(party.party_records(inputs))
