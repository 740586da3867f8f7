"""Reference SQL for the master party stages, for checking the Spark plans.

Each constant is a standalone query over the seven input tables registered as
views under their role names (``organization``, ``party_role``,
``contract_stub``, ``domain_code``, ``point_of_contact``, ``group_lookup``,
``master_org``).  The SQL is written for DuckDB and states the semantics
directly, without the Spark plans' skew handling; the tests compare both as
multisets.  Trimming is written ``trim(x, ' ')`` because DuckDB's one-argument
trim also strips other white space.  ``as_of`` is the default instant,
2021-06-01 00:00:00.
"""

from __future__ import annotations

_AS_OF = "TIMESTAMP '2021-06-01 00:00:00'"
_TS_SHAPE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?$'"

_PARTY_CONTRACTS = """
SELECT o.org_class, o.org_id, o.org_name, o.tax_id, o.last_updated, o.party_type_code,
       r.role_code, r.contract_class, r.contract_id,
       c.start_date, c.end_date, c.status_code, c.reference_number,
       ds.label AS contract_status, dt.label AS party_type, dr.label AS party_role
FROM organization o
LEFT JOIN party_role r ON o.org_class = r.org_class AND o.org_id = r.org_id
LEFT JOIN contract_stub c ON r.contract_class = c.contract_class AND r.contract_id = c.contract_id
LEFT JOIN domain_code ds ON c.status_code = ds.code
LEFT JOIN domain_code dt ON o.party_type_code = dt.code
LEFT JOIN domain_code dr ON r.role_code = dr.code
"""

_CURRENT_CONTACTS = """
SELECT org_class, org_id, max(contact_name) AS contact_name
FROM point_of_contact
WHERE org_class > '0' AND valid_from = 'NULL'
GROUP BY org_class, org_id
"""

_CONTACT_BOUNDS = f"""
SELECT *,
  CASE WHEN valid_from IS NULL OR valid_from = 'NULL' THEN TIMESTAMP '1800-01-01 00:00:00'
       WHEN regexp_full_match(valid_from, {_TS_SHAPE}) THEN TRY_CAST(valid_from AS TIMESTAMP) END AS lo,
  CASE WHEN valid_to IS NULL OR valid_to = 'NULL' THEN TIMESTAMP '2100-01-01 00:00:00'
       WHEN regexp_full_match(valid_to, {_TS_SHAPE}) THEN TRY_CAST(valid_to AS TIMESTAMP) END AS hi
FROM point_of_contact
"""

_CONTACTS_VALID_AT = f"""
SELECT org_class, org_id, contact_name, valid_from, valid_to, last_updated
FROM ({_CONTACT_BOUNDS}) b
WHERE lo <= {_AS_OF} AND {_AS_OF} <= hi
"""

_CURRENT_CONTACTS_CORRECTED = f"""
SELECT org_class, org_id, max(contact_name) AS contact_name
FROM ({_CONTACTS_VALID_AT}) v
WHERE org_class > '0'
GROUP BY org_class, org_id
"""


def _party_records(contacts: str) -> str:
    return f"""
SELECT pc.org_class, pc.org_id,
  CASE WHEN pc.org_id IS NULL THEN ''
       WHEN TRY_CAST(regexp_extract(pc.org_id, '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) > 0
       THEN concat_ws('~', pc.org_class, pc.org_id) END AS party_key,
  CASE WHEN strpos(pc.reference_number, ':') = 0 THEN pc.reference_number
       ELSE substr(pc.reference_number, 1, strpos(pc.reference_number, ':') - 1) END AS group_no,
  CASE WHEN strpos(pc.reference_number, ':') = 0 THEN ''
       ELSE substr(pc.reference_number, strpos(pc.reference_number, ':') + 1) END AS account_no,
  pc.org_name AS account_name, pc.tax_id, pc.start_date, pc.end_date,
  pc.contract_status, pc.party_type, pc.party_role, pc.last_updated,
  cc.contact_name, CAST(NULL AS VARCHAR) AS cont_name, CAST(NULL AS VARCHAR) AS erisa_ind
FROM ({_PARTY_CONTRACTS}) pc
LEFT JOIN ({contacts}) cc ON pc.org_class = cc.org_class AND pc.org_id = cc.org_id
WHERE pc.reference_number IS NOT NULL
"""


_PREPARED_LOOKUP = """
SELECT trim(g.group_no, ' ') AS group_no, trim(g.account_no, ' ') AS account_no,
       g.group_name, g.org_code, g.market_segment, g.situs_state, g.benefit_office,
       g.account_manager, g.account_exec, g.sales_code, g.rating_state, g.bill_state,
       g.lives, g.source, m.org_seq_id, m.federal_id, m.sic_code, m.sic_desc,
       m.master_sales_code, m.sales_rep
FROM group_lookup g
LEFT JOIN master_org m ON trim(g.org_code, ' ') = trim(m.master_name, ' ') AND m.master_status = 'ACTIVE'
"""

_FIELDS = """party_key, group_no, group_name, account_no, account_name, party_type, party_role,
  contract_status, tax_id, start_date, end_date, contact_name, market_segment, benefit_office,
  bill_state, rating_state, cont_name, erisa_ind"""


def _lookup_exact(contacts: str) -> str:
    return f"""
SELECT r.party_key, r.group_no, l.group_name, r.account_no, r.account_name, r.party_type,
       r.party_role, r.contract_status, r.tax_id, r.start_date, r.end_date, r.contact_name,
       l.market_segment, l.benefit_office, l.bill_state, l.rating_state, r.cont_name, r.erisa_ind
FROM ({_party_records(contacts)}) r
LEFT JOIN ({_PREPARED_LOOKUP}) l ON r.group_no = l.group_no AND r.account_no = l.account_no
"""


def _matched(contacts: str) -> str:
    return f"SELECT * FROM ({_lookup_exact(contacts)}) e WHERE group_name IS NOT NULL"


def _rejects(contacts: str) -> str:
    return f"SELECT * FROM ({_lookup_exact(contacts)}) e WHERE group_name IS NULL"


def _fallback(contacts: str) -> str:
    cols = ", ".join(f"j.{c.strip()}" for c in _FIELDS.split(","))
    return f"""
SELECT {cols}
FROM ({_rejects(contacts)}) j
JOIN ({_PREPARED_LOOKUP}) l ON j.group_no = l.group_no
"""


def _fallback_corrected(contacts: str) -> str:
    return f"""
SELECT j.party_key, j.group_no, coalesce(j.group_name, r.group_name) AS group_name, j.account_no,
       j.account_name, j.party_type, j.party_role, j.contract_status, j.tax_id, j.start_date,
       j.end_date, j.contact_name, coalesce(j.market_segment, r.market_segment) AS market_segment,
       coalesce(j.benefit_office, r.benefit_office) AS benefit_office,
       coalesce(j.bill_state, r.bill_state) AS bill_state,
       coalesce(j.rating_state, r.rating_state) AS rating_state, j.cont_name, j.erisa_ind
FROM ({_rejects(contacts)}) j
JOIN (
  SELECT group_no, group_name, market_segment, benefit_office, bill_state, rating_state,
         row_number() OVER (PARTITION BY group_no ORDER BY account_no ASC NULLS LAST,
           group_name ASC NULLS LAST, market_segment ASC NULLS LAST, benefit_office ASC NULLS LAST,
           bill_state ASC NULLS LAST, rating_state ASC NULLS LAST) AS rn
  FROM ({_PREPARED_LOOKUP}) l WHERE group_no IS NOT NULL) r
ON j.group_no = r.group_no AND r.rn = 1
"""


def _records(fields_sql: str, keep_positions: bool) -> str:
    names = [c.strip() for c in _FIELDS.split(",")]
    parts = [f"coalesce({c}, '')" if keep_positions else c for c in names]
    return f"SELECT concat_ws('|', {', '.join(parts)}) AS record FROM ({fields_sql}) f"


PARTY_CONTRACTS_SQL = _PARTY_CONTRACTS
CURRENT_CONTACTS_SQL = _CURRENT_CONTACTS
CURRENT_CONTACTS_CORRECTED_SQL = _CURRENT_CONTACTS_CORRECTED
CONTACTS_VALID_AT_SQL = _CONTACTS_VALID_AT
PARTY_RECORDS_SQL = _party_records(_CURRENT_CONTACTS)
PREPARED_LOOKUP_SQL = _PREPARED_LOOKUP
LOOKUP_EXACT_SQL = _lookup_exact(_CURRENT_CONTACTS)
LOOKUP_MATCHED_SQL = _matched(_CURRENT_CONTACTS)
LOOKUP_REJECTS_SQL = _rejects(_CURRENT_CONTACTS)
LOOKUP_FALLBACK_SQL = _fallback(_CURRENT_CONTACTS)
LOOKUP_FALLBACK_CORRECTED_SQL = _fallback_corrected(_CURRENT_CONTACTS)
PARTY_MASTER_FIELDS_SQL = f"{_matched(_CURRENT_CONTACTS)} UNION ALL {_fallback(_CURRENT_CONTACTS)}"
PARTY_MASTER_FIELDS_CORRECTED_SQL = (
    f"{_matched(_CURRENT_CONTACTS_CORRECTED)} UNION ALL {_fallback_corrected(_CURRENT_CONTACTS_CORRECTED)}"
)
PARTY_EXTRACT_SQL = _records(PARTY_MASTER_FIELDS_SQL, keep_positions=False)
PARTY_EXTRACT_CORRECTED_SQL = _records(PARTY_MASTER_FIELDS_CORRECTED_SQL, keep_positions=True)
DROPPED_REJECTS_SQL = f"""
SELECT * FROM ({_rejects(_CURRENT_CONTACTS)}) j
WHERE NOT EXISTS (SELECT 1 FROM ({_PREPARED_LOOKUP}) l WHERE l.group_no = j.group_no)
"""
