"""Input roles, source headers and output fields of the master party job.

Each working column lists the source headers it may arrive under: its own
snake_case name, and the header the legacy extracts use.  Headers match
case-insensitively, so extracts from either naming load unchanged.
"""

from __future__ import annotations

# The seven input roles, in manifest line order.
ROLES = (
    "organization",
    "party_role",
    "contract_stub",
    "domain_code",
    "point_of_contact",
    "group_lookup",
    "master_org",
)

# Source headers of the legacy extracts, per role and working column
# (None: the column has no legacy header and loads by its own name).
SOURCE_HEADERS = {
    "organization": {
        "org_class": "CABC",
        "org_id": "IABC",
        "org_name": "NAMEABC",
        "tax_id": "CORPORATETAXNABC",
        "start_date": "STARTDATEABC",
        "last_updated": "LASTUPDATEDATEABC",
        "party_type_code": "PARTYTYPEABC",
    },
    "party_role": {
        "org_class": "C_OCPRTY_CONTRACTROLESABC",
        "org_id": "I_OCPRTY_CONTRACTROLESABC",
        "role_code": "ROLEABC",
        "contract_class": "C_OCCTRSTB_CONTRACTROLESABC",
        "contract_id": "I_OCCTRSTB_CONTRACTROLESABC",
    },
    "contract_stub": {
        "contract_class": "CABC",
        "contract_id": "IABC",
        "start_date": "STARTDATEABC",
        "end_date": "ENDDATEABC",
        "status_code": "CONTRACTSTATUABC",
        "reference_number": "REFERENCENUMBABC",
    },
    "domain_code": {
        "code": "IABC",
        "label": "NAMEABC",
    },
    "point_of_contact": {
        "org_class": "C_OCPRTY_POINTSOFCONTAABC",
        "org_id": "I_OCPRTY_POINTSOFCONTAABC",
        "contact_name": "CONTACTNAMEABC",
        "valid_from": "EFFECTIVEFROMABC",
        "valid_to": "EFFECTIVETOABC",
        "last_updated": None,
    },
    "group_lookup": {
        "group_no": "GROUP_NOABC",
        "account_no": "ACCT_NOABC",
        "group_name": "GROUP_NMABC",
        "org_code": "CURR_CDABC",
        "market_segment": "MKT_SEGMNTABC",
        "situs_state": "SITUS_STABC",
        "benefit_office": "BOCABC",
        "account_manager": "ACCT_MGRABC",
        "account_exec": "ACCT_EXEC_NMABC",
        "sales_code": "SALES_CDABC",
        "rating_state": "RATING_STABC",
        "bill_state": "BILL_STABC",
        "lives": "NO_OF_LVSABC",
        "source": "SRCABC",
    },
    "master_org": {
        "master_name": "ORG_NMABC",
        "master_status": "ORG_STUSABC",
        "org_seq_id": "ORG_SEQ_IDABC",
        "federal_id": "PRTY_FED_IDABC",
        "sic_code": "PRTY_SIC_CDABC",
        "sic_desc": "PRTY_SIC_CD_DESCABC",
        "master_sales_code": "PRTY_SLS_CDABC",
        "sales_rep": "PRTY_SLS_REP_NMABC",
    },
}

# Columns the job reads but can do without: absent ones become NULL text.
OPTIONAL_COLUMNS = {
    "organization": ("start_date",),
    "point_of_contact": ("last_updated",),
    "group_lookup": ("situs_state", "account_manager", "account_exec", "sales_code", "lives", "source"),
    "master_org": ("federal_id", "sic_code", "sic_desc", "master_sales_code", "sales_rep"),
}

ORG_KEY = ("org_class", "org_id")
CONTRACT_KEY = ("contract_class", "contract_id")
LOOKUP_KEY = ("group_no", "account_no")

# The 18 master party fields, in record order.
MASTER_FIELDS = (
    "party_key",
    "group_no",
    "group_name",
    "account_no",
    "account_name",
    "party_type",
    "party_role",
    "contract_status",
    "tax_id",
    "start_date",
    "end_date",
    "contact_name",
    "market_segment",
    "benefit_office",
    "bill_state",
    "rating_state",
    "cont_name",
    "erisa_ind",
)

# Always-NULL placeholder fields of the master record.
PLACEHOLDERS = ("cont_name", "erisa_ind")

# Lookup attributes copied into the master fields; group_name flags a match.
LOOKUP_ATTRIBUTES = ("group_name", "market_segment", "benefit_office", "bill_state", "rating_state")

# Order that picks a group's representative lookup row in the corrected fallback.
REPRESENTATIVE_ORDER = ("account_no", "group_name", "market_segment", "benefit_office", "bill_state", "rating_state")

PARTY_CONTRACT_COLUMNS = (
    "org_class",
    "org_id",
    "org_name",
    "tax_id",
    "last_updated",
    "party_type_code",
    "role_code",
    "contract_class",
    "contract_id",
    "start_date",
    "end_date",
    "status_code",
    "reference_number",
    "contract_status",
    "party_type",
    "party_role",
)

PARTY_RECORD_COLUMNS = (
    "org_class",
    "org_id",
    "party_key",
    "group_no",
    "account_no",
    "account_name",
    "tax_id",
    "start_date",
    "end_date",
    "contract_status",
    "party_type",
    "party_role",
    "last_updated",
    "contact_name",
    "cont_name",
    "erisa_ind",
)

PREPARED_LOOKUP_COLUMNS = (
    "group_no",
    "account_no",
    "group_name",
    "org_code",
    "market_segment",
    "situs_state",
    "benefit_office",
    "account_manager",
    "account_exec",
    "sales_code",
    "rating_state",
    "bill_state",
    "lives",
    "source",
    "org_seq_id",
    "federal_id",
    "sic_code",
    "sic_desc",
    "master_sales_code",
    "sales_rep",
)

# Code columns decoded through the shared code table, and their label names.
DECODED_CODES = {"status_code": "contract_status", "party_type_code": "party_type", "role_code": "party_role"}

DEFAULT_AS_OF = "2021-06-01 00:00:00"


def header_mapping(role: str) -> dict[str, tuple[str, ...]]:
    """Working column -> accepted source headers, for one role."""
    return {name: (name,) if header is None else (name, header) for name, header in SOURCE_HEADERS[role].items()}


def table_ddl(role: str) -> str:
    """DDL of a role's table stored under its working column names (all text)."""
    return ", ".join(f"{name} string" for name in SOURCE_HEADERS[role])
