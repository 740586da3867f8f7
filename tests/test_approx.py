"""Approximate and sampled queries against exact brute-force versions."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from enrichkit.plans import diagnostics, party, quality, reports
from enrichkit.plans.party import read_tables
from enrichkit.sources.files import manifest_summary, write_csv_extract

from .conftest import table_dir


def test_input_profile_approx_bounds(spark):
    tables = read_tables(spark, table_dir("sf0.01"))
    approx = {(r.table_name, r.column_name): r for r in
              reports.input_profile_approx(tables).collect()}
    exact = {(r.table_name, r.column_name): r for r in quality.input_column_profile(tables).collect()}
    cells = quality.all_cells(tables).where(F.col("value").isNotNull())
    top = cells.groupBy("table_name", "column_name", "value").count().groupBy("table_name", "column_name").agg(
        F.max("count").alias("top"), F.sum("count").alias("n"))
    tops = {(r.table_name, r.column_name): r.top / r.n for r in top.collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a.row_count == e.row_count
        if e.distinct_count < 100:
            assert a.approx_distinct == e.distinct_count, key
        else:
            assert abs(a.approx_distinct - e.distinct_count) <= 0.05 * e.distinct_count, key
        if key in tops:
            assert abs(a.approx_top_share - tops[key]) <= 0.02, key
        else:
            assert a.approx_top_share is None


def test_approx_parties_per_group(spark):
    fields = party.master_fields(party.PartyInputs.read_parquet(spark, table_dir("sf0.01")))
    approx = {r.group_no: r for r in diagnostics.approx_parties_per_group(fields).collect()}
    exact = fields.groupBy("group_no").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("party_key").alias("p"))
    for r in exact.collect():
        a = approx[r.group_no]
        assert a.record_count == r.n
        assert a.approx_parties == r.p if r.p < 100 else abs(a.approx_parties - r.p) <= 0.05 * r.p


def test_sample_records_is_bernoulli_and_repeatable(spark):
    records = party.records(party.PartyInputs.read_parquet(spark, table_dir("sf0.01")))
    n = records.count()
    fraction = 0.1
    first = reports.sample_records(records, fraction, seed=11)
    rows = [r.record for r in first.collect()]
    assert abs(len(rows) - n * fraction) <= 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
    full = {r.record: r["count"] for r in records.groupBy("record").count().collect()}
    for rec in set(rows):
        assert rows.count(rec) <= full[rec]
    again = sorted(r.record for r in reports.sample_records(records.repartition(3), fraction, seed=11).collect())
    assert again == sorted(rows)


def test_manifest_summary_counts_rows(spark, scratch_dir):
    tables = read_tables(spark, table_dir("sf0.001"))
    roles = ["organization", "domain_code"]
    for role in roles:
        write_csv_extract(tables[role], os.path.join(scratch_dir, f"{role}.csv"))
    manifest = os.path.join(scratch_dir, "manifest.txt")
    with open(manifest, "w") as fh:
        fh.write("organization.csv\n\n domain_code.csv\nextra.csv\n")
    got = {r.role: (r.role_no, r.path, r.row_count) for r in manifest_summary(spark, scratch_dir, manifest, roles).collect()}
    assert got == {
        "organization": (1, f"{scratch_dir}/organization.csv", tables["organization"].count()),
        "domain_code": (2, f"{scratch_dir}/domain_code.csv", tables["domain_code"].count()),
    }
