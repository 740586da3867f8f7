"""Edge cases: empty inputs, missing columns, NULL keys, invariants between stages."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from enrichkit.operators.shape import MissingColumnError
from enrichkit.plans import diagnostics, party, quality
from enrichkit.plans.schema import ORG_KEY, ROLES, table_ddl

from .conftest import table_dir


def _empty_inputs(spark):
    return {r: spark.createDataFrame([], table_ddl(r)) for r in ROLES}


def test_empty_inputs_give_empty_results(spark):
    inputs = party.PartyInputs.from_tables(_empty_inputs(spark))
    assert party.records(inputs).count() == 0
    assert party.records(inputs, party.CORRECTED).count() == 0
    assert party.party_contracts(inputs).count() == 0
    report = {r.table_name: r for r in quality.duplicate_rows_report(_empty_inputs(spark)).collect()}
    assert set(report) == set(ROLES) and all(r.row_count == 0 for r in report.values())
    stages = {r.stage: r.row_count for r in diagnostics.extract_reconciliation(inputs).collect()}
    assert stages["party_extract"] == 0 and stages["organization"] == 0


def test_missing_required_column_is_an_error(spark):
    tables = _empty_inputs(spark)
    tables["party_role"] = tables["party_role"].drop("role_code")
    with pytest.raises(MissingColumnError, match="role_code"):
        party.PartyInputs.from_tables(tables)


def test_optional_columns_may_be_absent(spark):
    tables = _empty_inputs(spark)
    tables["organization"] = tables["organization"].drop("start_date")
    tables["master_org"] = tables["master_org"].select("master_name", "master_status", "org_seq_id")
    inputs = party.PartyInputs.from_tables(tables)
    assert "sales_rep" in party.prepared_lookup(inputs).columns


def test_headers_match_in_any_case(spark):
    tables = _empty_inputs(spark)
    tables["domain_code"] = spark.createDataFrame([("1", "One")], "CODE string, Label string")
    inputs = party.PartyInputs.from_tables(tables)
    assert inputs.domain_code.collect() == [("1", "One")]


def test_null_keys_match_nothing(spark):
    tables = _empty_inputs(spark)
    # made-up rows for the test: an organisation and a role whose keys are NULL
    tables["organization"] = spark.createDataFrame(
        [(None, "1", "Nameless", None, None, None, None), ("1", None, "No id", None, None, None, None)],
        table_ddl("organization"),
    )
    tables["party_role"] = spark.createDataFrame(
        [(None, "1", "r", "9", "1"), ("1", None, "r", "9", "1")], table_ddl("party_role")
    )
    inputs = party.PartyInputs.from_tables(tables)
    rows = party.party_contracts(inputs).collect()
    assert len(rows) == 2 and all(r.role_code is None for r in rows)
    assert quality.orphan_roles(inputs).count() == 2


def test_matched_and_rejects_partition_the_exact_lookup(spark):
    inputs = party.PartyInputs.read_parquet(spark, table_dir("odd"))
    exact = party.lookup_exact(inputs)
    both = party.lookup_matched(inputs).unionByName(party.lookup_rejects(inputs))
    assert Counter(map(tuple, exact.collect())) == Counter(map(tuple, both.collect()))


def test_current_contacts_unique_per_key(spark):
    inputs = party.PartyInputs.read_parquet(spark, table_dir("odd"))
    for profile in (party.AS_WRITTEN, party.CORRECTED):
        contacts = party.current_contacts(inputs.point_of_contact, profile)
        assert contacts.groupBy(*ORG_KEY).count().where(F.col("count") > 1).count() == 0
