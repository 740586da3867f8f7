"""Named queries over a folder of input tables stored as ``<role>.parquet``.

Each function takes a Spark session and the folder, reads the tables it
needs and returns a DataFrame.  Building one may run small jobs that find
hot keys, check the size of code tables or store an intermediate table.  The functions
are thin: the work lives in ``party``, ``quality``, ``diagnostics``,
``reports``, ``contracts`` and ``organizations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichkit.operators.lookup import COPIES
from enrichkit.operators.shape import preview
from enrichkit.plans import contracts, diagnostics, organizations, party, quality, reports
from enrichkit.plans.party import PartyInputs


def _inputs(spark: SparkSession, folder: str) -> PartyInputs:
    return PartyInputs.read_parquet(spark, folder)


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return party.read_tables(spark, folder)


# --- master party stages ----------------------------------------------------------


def party_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return party.party_contracts(_inputs(spark, folder))


def current_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return party.current_contacts(_inputs(spark, folder).point_of_contact)


def current_contacts_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return party.current_contacts(_inputs(spark, folder).point_of_contact, party.CORRECTED)


def party_records(spark: SparkSession, folder: str) -> DataFrame:
    return party.party_records(_inputs(spark, folder))


def prepared_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return party.prepared_lookup(_inputs(spark, folder))


def lookup_exact(spark: SparkSession, folder: str) -> DataFrame:
    return party.lookup_exact(_inputs(spark, folder))


def lookup_matched(spark: SparkSession, folder: str) -> DataFrame:
    return party.lookup_matched(_inputs(spark, folder))


def lookup_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return party.lookup_rejects(_inputs(spark, folder))


def lookup_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return party.lookup_fallback(_inputs(spark, folder))


def lookup_fallback_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return party.lookup_fallback(_inputs(spark, folder), party.CORRECTED)


def party_master_fields(spark: SparkSession, folder: str) -> DataFrame:
    return party.master_fields(_inputs(spark, folder))


def party_master_fields_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return party.master_fields(_inputs(spark, folder), party.CORRECTED)


def preview_records(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return preview(party.records(_inputs(spark, folder), counted=True), n, copies=COPIES)


def record_fields_back(spark: SparkSession, folder: str) -> DataFrame:
    return reports.record_fields_back(party.records(_inputs(spark, folder), party.CORRECTED))


def sample_records(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    return reports.sample_records(party.records(_inputs(spark, folder), counted=True), fraction, seed)


# --- single stages -----------------------------------------------------------------


def conform_sources(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conform_sources(_raw(spark, folder))


def org_roles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.org_roles(_inputs(spark, folder))


def role_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.role_contracts(_inputs(spark, folder))


def contract_status_labels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contract_status_labels(_inputs(spark, folder))


def max_contact_name(spark: SparkSession, folder: str) -> DataFrame:
    return reports.max_contact_name(_inputs(spark, folder).point_of_contact)


def contacts_valid_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contacts_valid_at(_inputs(spark, folder).point_of_contact)


def guarded_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.guarded_contacts(_inputs(spark, folder).point_of_contact)


def split_reference_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.split_reference_numbers(_inputs(spark, folder).contract_stub)


def organization_party_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.organization_party_keys(_inputs(spark, folder).organization)


def contact_class_defaulted(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contact_class_defaulted(_inputs(spark, folder).point_of_contact)


def contact_bounds_defaulted(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contact_bounds_defaulted(_inputs(spark, folder).point_of_contact)


# --- data quality --------------------------------------------------------------------


def input_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.input_column_profile(_raw(spark, folder))


def input_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.input_profile_approx(_raw(spark, folder))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows_report(_raw(spark, folder))


def duplicate_org_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_org_keys(_raw(spark, folder)["organization"])


def orphan_roles(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    return quality.orphan_roles(inputs, party.HotKeys.detect(inputs))


def roles_without_contract(spark: SparkSession, folder: str) -> DataFrame:
    return quality.roles_without_contract(_inputs(spark, folder))


def unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_codes(_inputs(spark, folder))


def ambiguous_domain_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ambiguous_domain_codes(_inputs(spark, folder).domain_code)


def malformed_reference_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.malformed_reference_numbers(_inputs(spark, folder).contract_stub)


def invalid_party_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_party_ids(_inputs(spark, folder).organization)


def contract_date_issues(spark: SparkSession, folder: str) -> DataFrame:
    return quality.contract_date_issues(_inputs(spark, folder).contract_stub)


def master_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.master_name_collisions(_inputs(spark, folder).master_org)


def lookup_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lookup_key_duplicates(party.prepared_lookup(_inputs(spark, folder)))


def lookup_orphan_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lookup_orphan_codes(_inputs(spark, folder))


def master_status_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.master_status_variants(_inputs(spark, folder).master_org)


def padded_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.padded_lookup_keys(_inputs(spark, folder))


def shared_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.shared_tax_ids(_inputs(spark, folder).organization)


def group_account_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.group_account_rollup(_inputs(spark, folder))


# --- diagnostics and summaries ------------------------------------------------------


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.reject_reasons(_inputs(spark, folder))


def dropped_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.dropped_rejects(_inputs(spark, folder))


def lookup_coverage_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.lookup_coverage_by_group(_inputs(spark, folder))


def fallback_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.fallback_fanout(_inputs(spark, folder))


def extract_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.extract_reconciliation(_inputs(spark, folder))


def organizations_dropped(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.organizations_dropped(_inputs(spark, folder))


def records_per_party(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.records_per_party(party.master_fields(_inputs(spark, folder), counted=True))


def profile_difference(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    hot = party.HotKeys.detect(inputs)
    return diagnostics.profile_difference(
        party.master_fields(inputs, hot=hot, counted=True),
        party.master_fields(inputs, party.CORRECTED, hot=hot, counted=True),
    )


def delimiter_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.delimiter_collisions(party.master_fields(_inputs(spark, folder), counted=True))


def approx_parties_per_group(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.approx_parties_per_group(party.master_fields(_inputs(spark, folder), counted=True))


def contacts_per_org(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contacts_per_org(_inputs(spark, folder).point_of_contact)


def party_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.party_type_mix(_inputs(spark, folder))


def contracts_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contracts_by_status(_inputs(spark, folder))


def heavy_parties(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return reports.heavy_parties(_inputs(spark, folder).party_role, k)


def contact_name_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contact_name_history(_inputs(spark, folder).point_of_contact)


def contact_coverage_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contact_coverage_at(_inputs(spark, folder))


# --- contracts and organisations ------------------------------------------------------


def contracts_in_force(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    return contracts.contracts_in_force(inputs.contract_stub, inputs.group_lookup)


def renewals_due(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.renewals_due(_inputs(spark, folder))


def reference_repairs(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    return contracts.reference_repairs(inputs.contract_stub, inputs.group_lookup)


def organization_history(spark: SparkSession, folder: str) -> DataFrame:
    return organizations.organization_history(_inputs(spark, folder).organization)


def master_party_ids(spark: SparkSession, folder: str) -> DataFrame:
    return organizations.master_party_ids(_inputs(spark, folder).organization)


def party_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return organizations.party_relationships(_inputs(spark, folder).party_role)
