"""Reports and single-stage queries against their reference SQL."""

from __future__ import annotations

import pytest

from enrichkit.plans import queries as q
from enrichkit.plans import report_sql as rs

from .conftest import assert_same, duck, table_dir

REPORTS = {
    "input_column_profile": (q.input_column_profile, rs.INPUT_COLUMN_PROFILE_SQL),
    "duplicate_rows_report": (q.duplicate_rows_report, rs.DUPLICATE_ROWS_REPORT_SQL),
    "duplicate_org_keys": (q.duplicate_org_keys, rs.DUPLICATE_ORG_KEYS_SQL),
    "orphan_roles": (q.orphan_roles, rs.ORPHAN_ROLES_SQL),
    "roles_without_contract": (q.roles_without_contract, rs.ROLES_WITHOUT_CONTRACT_SQL),
    "unknown_codes": (q.unknown_codes, rs.UNKNOWN_CODES_SQL),
    "ambiguous_domain_codes": (q.ambiguous_domain_codes, rs.AMBIGUOUS_DOMAIN_CODES_SQL),
    "malformed_reference_numbers": (q.malformed_reference_numbers, rs.MALFORMED_REFERENCE_NUMBERS_SQL),
    "invalid_party_ids": (q.invalid_party_ids, rs.INVALID_PARTY_IDS_SQL),
    "contract_date_issues": (q.contract_date_issues, rs.CONTRACT_DATE_ISSUES_SQL),
    "master_name_collisions": (q.master_name_collisions, rs.MASTER_NAME_COLLISIONS_SQL),
    "lookup_key_duplicates": (q.lookup_key_duplicates, rs.LOOKUP_KEY_DUPLICATES_SQL),
    "lookup_orphan_codes": (q.lookup_orphan_codes, rs.LOOKUP_ORPHAN_CODES_SQL),
    "master_status_variants": (q.master_status_variants, rs.MASTER_STATUS_VARIANTS_SQL),
    "padded_lookup_keys": (q.padded_lookup_keys, rs.PADDED_LOOKUP_KEYS_SQL),
    "shared_tax_ids": (q.shared_tax_ids, rs.SHARED_TAX_IDS_SQL),
    "group_account_rollup": (q.group_account_rollup, rs.GROUP_ACCOUNT_ROLLUP_SQL),
    "org_roles": (q.org_roles, rs.ORG_ROLES_SQL),
    "role_contracts": (q.role_contracts, rs.ROLE_CONTRACTS_SQL),
    "contract_status_labels": (q.contract_status_labels, rs.CONTRACT_STATUS_LABELS_SQL),
    "max_contact_name": (q.max_contact_name, rs.MAX_CONTACT_NAME_SQL),
    "contacts_valid_at": (q.contacts_valid_at, rs.CONTACTS_VALID_AT_SQL),
    "guarded_contacts": (q.guarded_contacts, rs.GUARDED_CONTACTS_SQL),
    "split_reference_numbers": (q.split_reference_numbers, rs.SPLIT_REFERENCE_NUMBERS_SQL),
    "organization_party_keys": (q.organization_party_keys, rs.ORGANIZATION_PARTY_KEYS_SQL),
    "contact_class_defaulted": (q.contact_class_defaulted, rs.CONTACT_CLASS_DEFAULTED_SQL),
    "contact_bounds_defaulted": (q.contact_bounds_defaulted, rs.CONTACT_BOUNDS_DEFAULTED_SQL),
    "contacts_per_org": (q.contacts_per_org, rs.CONTACTS_PER_ORG_SQL),
    "party_type_mix": (q.party_type_mix, rs.PARTY_TYPE_MIX_SQL),
    "contracts_by_status": (q.contracts_by_status, rs.CONTRACTS_BY_STATUS_SQL),
    "heavy_parties": (q.heavy_parties, rs.HEAVY_PARTIES_SQL),
    "contact_name_history": (q.contact_name_history, rs.CONTACT_NAME_HISTORY_SQL),
    "conform_sources": (q.conform_sources, rs.CONFORM_SOURCES_SQL),
    "reject_reasons": (q.reject_reasons, rs.REJECT_REASONS_SQL),
    "dropped_rejects": (q.dropped_rejects, rs.DROPPED_REJECTS_SQL),
    "lookup_coverage_by_group": (q.lookup_coverage_by_group, rs.LOOKUP_COVERAGE_BY_GROUP_SQL),
    "fallback_fanout": (q.fallback_fanout, rs.FALLBACK_FANOUT_SQL),
    "extract_reconciliation": (q.extract_reconciliation, rs.EXTRACT_RECONCILIATION_SQL),
    "organizations_dropped": (q.organizations_dropped, rs.ORGANIZATIONS_DROPPED_SQL),
    "records_per_party": (q.records_per_party, rs.RECORDS_PER_PARTY_SQL),
    "profile_difference": (q.profile_difference, rs.PROFILE_DIFFERENCE_SQL),
    "delimiter_collisions": (q.delimiter_collisions, rs.DELIMITER_COLLISIONS_SQL),
    "preview_records": (q.preview_records, rs.PREVIEW_RECORDS_SQL),
    "record_fields_back": (q.record_fields_back, rs.RECORD_FIELDS_BACK_SQL),
    "contact_coverage_at": (q.contact_coverage_at, rs.CONTACT_COVERAGE_AT_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, folder, name):
    build, query = REPORTS[name]
    assert_same(build(spark, table_dir(folder)), duck(table_dir(folder)), query)
