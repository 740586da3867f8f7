"""Reports on small made-up rows whose expected results are written out by hand."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from enrichkit.functions.columns import as_of_literal, composite_key
from enrichkit.operators.shape import MissingColumnError
from enrichkit.plans import party, quality, refresh, reports
from enrichkit.plans.schema import SOURCE_HEADERS, table_ddl

from .conftest import table_dir

CONTACTS = table_ddl("point_of_contact")


def test_top_share_of_a_nearly_empty_column(spark):
    table = spark.range(400_000).selectExpr("if(id = 77, 'x', null) as a", "string(id % 3) as b", "string(null) as c", "string(id) as d")
    rows = {r.column_name: r for r in reports.input_profile_approx({"t": table}, ["t"]).collect()}
    assert {r.row_count for r in rows.values()} == {400_000}
    assert (rows["a"].approx_distinct, rows["a"].approx_top_share) == (1, 1.0)
    assert rows["b"].approx_distinct == 3 and abs(rows["b"].approx_top_share - 1 / 3) < 0.001
    assert (rows["c"].approx_distinct, rows["c"].approx_top_share) == (0, None)
    assert abs(rows["d"].approx_distinct - 400_000) < 8_000 and rows["d"].approx_top_share <= 0.02


def test_empty_text_is_a_distinct_value(spark):
    table = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("a",)], "v string")
    row = reports.input_profile_approx({"t": table}, ["t"]).collect()[0]
    assert (row.row_count, row.approx_distinct, row.approx_top_share) == (5, 3, 0.5)


def test_open_bounds_are_never_reversed(spark):
    bounds = [(None, "1753-01-01"), ("NULL", "1753-01-01"), ("2150-01-01", None), ("2020-01-02", "2020-01-01"), ("2020-01-01", "2020-01-01"), ("x", None)]
    contacts = spark.createDataFrame([("1", str(i), "n", a, b, "u") for i, (a, b) in enumerate(bounds)], "org_class string, org_id string, contact_name string, valid_from string, valid_to string, last_updated string")
    found = {r.org_id: r.quarantine_reason for r in quality.contact_quarantine(contacts).collect()}
    assert found == {"0": None, "1": None, "2": None, "3": "interval_reversed", "4": None, "5": "from_unreadable"}


def test_keys_that_only_look_alike_share_a_tax_id(spark):
    organizations = spark.createDataFrame([("a~b", "c", "1-2"), ("a", "b~c", "12"), ("a", "b~c", "12"), ("x", "y", "3")], "org_class string, org_id string, tax_id string")
    rows = quality.shared_tax_ids(organizations).collect()
    assert [(r.tax_id, r.org_keys, r.parties) for r in rows] == [("12", 2, ["a~b~c", "a~b~c"])]


def test_fraction_needs_a_digit(spark):
    ids = spark.createDataFrame([("7.",), ("7.0",), ("7",), ("+7.25",)], "id string")
    keys = [r.k for r in ids.select(composite_key(F.lit("1"), F.col("id")).alias("k")).collect()]
    assert keys == [None, "1~7.0", "1~7", "1~+7.25"]


def test_as_of_instants(spark):
    def value(as_of):
        return spark.range(1).select(as_of_literal(as_of).alias("t")).collect()[0].t

    assert value("2021-06-01") == value(datetime(2021, 6, 1)) == datetime(2021, 6, 1)
    assert value("2021-06-01 02:00:00+05:00") == datetime(2021, 5, 31, 21)
    assert abs(value("now") - datetime.now(timezone.utc).replace(tzinfo=None)) < timedelta(minutes=5)
    with pytest.raises(ValueError):
        as_of_literal("june")


def test_tables_are_read_with_their_own_columns(spark, scratch_dir):
    for role, headers in SOURCE_HEADERS.items():
        table = spark.read.parquet(os.path.join(table_dir("sf0.001"), f"{role}.parquet"))
        legacy = table.select(*(F.col(name).alias(header or name) for name, header in headers.items()))
        (legacy.withColumn("more", F.lit("m")) if role == "organization" else legacy).write.parquet(f"{scratch_dir}/{role}.parquet")
    inputs, plain = party.PartyInputs.read_parquet(spark, scratch_dir), party.PartyInputs.read_parquet(spark, table_dir("sf0.001"))
    assert inputs.organization.exceptAll(plain.organization).isEmpty() and inputs.organization.count() == plain.organization.count()
    profile = quality.input_column_profile(party.read_tables(spark, scratch_dir))
    assert profile.where("column_name = 'more'").count() == 1
    spark.read.parquet(f"{scratch_dir}/organization.parquet").select("more").write.parquet(f"{scratch_dir}/short/organization.parquet")
    with pytest.raises(MissingColumnError):
        reports.conform_sources({**party.read_tables(spark, scratch_dir), "organization": spark.read.parquet(f"{scratch_dir}/short/organization.parquet")})


def test_rebuild_replaces_everything_under_dynamic_overwrite(spark, scratch_dir):
    inputs = party.PartyInputs.read_parquet(spark, table_dir("odd"))
    few = inputs.with_tables(organization=inputs.organization.where("org_id < '15'"))
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for version in (inputs, few):
            refresh.build(version, f"{scratch_dir}/out", buckets=16)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert refresh.read_records(spark, f"{scratch_dir}/out").count() == party.records(few).count()
