"""The master party stages against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from enrichkit.plans import party
from enrichkit.plans import party_sql as sql
from enrichkit.plans.diagnostics import party_contract_count
from enrichkit.plans.schema import MASTER_FIELDS
from enrichkit.session import SkewSettings

from .conftest import assert_same, duck, spark_rows, table_dir

# Thresholds low enough that the association's keys and group count as hot,
# so the salted join paths run on the small test tables.
TINY_SKEW = SkewSettings(min_rows=20, max_keys=50, buckets=4, broadcast_rows=10, sample_fraction=1.0)

STAGES = {
    "party_contracts": (lambda i, s: party.party_contracts(i, skew=s), sql.PARTY_CONTRACTS_SQL),
    "current_contacts": (lambda i, s: party.current_contacts(i.point_of_contact), sql.CURRENT_CONTACTS_SQL),
    "current_contacts_corrected": (
        lambda i, s: party.current_contacts(i.point_of_contact, party.CORRECTED),
        sql.CURRENT_CONTACTS_CORRECTED_SQL,
    ),
    "party_records": (lambda i, s: party.party_records(i, skew=s), sql.PARTY_RECORDS_SQL),
    "prepared_lookup": (lambda i, s: party.prepared_lookup(i), sql.PREPARED_LOOKUP_SQL),
    "lookup_exact": (lambda i, s: party.lookup_exact(i, skew=s), sql.LOOKUP_EXACT_SQL),
    "lookup_matched": (lambda i, s: party.lookup_matched(i, skew=s), sql.LOOKUP_MATCHED_SQL),
    "lookup_rejects": (lambda i, s: party.lookup_rejects(i, skew=s), sql.LOOKUP_REJECTS_SQL),
    "lookup_fallback": (lambda i, s: party.lookup_fallback(i, skew=s), sql.LOOKUP_FALLBACK_SQL),
    "lookup_fallback_corrected": (
        lambda i, s: party.lookup_fallback(i, party.CORRECTED, skew=s),
        sql.LOOKUP_FALLBACK_CORRECTED_SQL,
    ),
    "master_fields": (lambda i, s: party.master_fields(i, skew=s), sql.PARTY_MASTER_FIELDS_SQL),
    "master_fields_corrected": (
        lambda i, s: party.master_fields(i, party.CORRECTED, skew=s),
        sql.PARTY_MASTER_FIELDS_CORRECTED_SQL,
    ),
    "records": (lambda i, s: party.records(i, skew=s), sql.PARTY_EXTRACT_SQL),
    "records_corrected": (lambda i, s: party.records(i, party.CORRECTED, skew=s), sql.PARTY_EXTRACT_CORRECTED_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("stage", sorted(STAGES))
def test_stage_matches_sql(spark, folder, stage):
    inputs = party.PartyInputs.read_parquet(spark, table_dir(folder))
    build, query = STAGES[stage]
    assert_same(build(inputs, SkewSettings()), duck(table_dir(folder)), query)


@pytest.mark.parametrize("stage", ["party_contracts", "party_records", "master_fields", "master_fields_corrected"])
def test_salted_paths_give_same_rows(spark, stage):
    """With tiny thresholds the hot keys are salted; the rows must not change."""
    inputs = party.PartyInputs.read_parquet(spark, table_dir("odd"))
    build, query = STAGES[stage]
    assert_same(build(inputs, TINY_SKEW), duck(table_dir("odd")), query)


@pytest.mark.parametrize("profile", [party.AS_WRITTEN, party.CORRECTED])
@pytest.mark.parametrize("skew", [SkewSettings(), TINY_SKEW], ids=["plain", "salted"])
def test_counted_fields_stand_for_the_repeated_rows(spark, profile, skew):
    inputs = party.PartyInputs.read_parquet(spark, table_dir("odd"))
    counted = party.master_fields(inputs, profile, skew=skew, counted=True)
    summed = counted.groupBy(*MASTER_FIELDS).agg(F.sum("copies"))
    repeated = party.master_fields(inputs, profile, skew=skew).groupBy(*MASTER_FIELDS).count()
    assert spark_rows(summed) == spark_rows(repeated)
    assert counted.count() <= party.lookup_exact(inputs, profile, skew=skew).count()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_party_contracts_are_counted_without_the_join(spark, folder):
    inputs = party.PartyInputs.read_parquet(spark, table_dir(folder))
    twice = inputs.with_tables(domain_code=inputs.domain_code.unionByName(inputs.domain_code))
    for tables in (inputs, twice):
        assert party_contract_count(tables).first().row_count == party.party_contracts(tables).count()
    assert party_contract_count(inputs.with_tables(organization=inputs.organization.limit(0))).first().row_count == 0
