"""Reference SQL for the quality, diagnostic and summary reports.

Standalone DuckDB queries over the seven input tables registered as views
under their role names (see ``party_sql`` for the conventions).  They state
each report's meaning directly, without the Spark plans' pre-aggregation and
skew handling, and the tests compare both as multisets.
"""

from __future__ import annotations

from enrichkit.plans import party_sql as ps
from enrichkit.plans.schema import ROLES, SOURCE_HEADERS

_WS = r"[ \t\x{00A0}]"
_FIELDS = [c.strip() for c in ps._FIELDS.split(",")]


def _profile_part(table: str, column: str) -> str:
    v = column
    blank = f"({v} IS NOT NULL AND regexp_replace({v}, '{_WS}', '', 'g') = '')"
    padded = f"(regexp_matches({v}, '^{_WS}|{_WS}$') AND NOT {blank})"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*)::BIGINT AS row_count,
  (count(*) - count({v}))::BIGINT AS null_count,
  count(*) FILTER (WHERE upper(trim({v}, ' ')) = 'NULL')::BIGINT AS text_null_count,
  count(*) FILTER (WHERE {blank})::BIGINT AS blank_count,
  count(*) FILTER (WHERE {padded})::BIGINT AS padded_count,
  count(DISTINCT {v})::BIGINT AS distinct_count,
  max(length({v}))::INTEGER AS max_length
FROM {table}"""


INPUT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile_part(t, c) for t in ROLES for c in SOURCE_HEADERS[t]
)

DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows,
  (sum(n) - count(*))::BIGINT AS repeated_rows, max(n)::BIGINT AS max_copies
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) c"""
    for t in ROLES
)

DUPLICATE_ORG_KEYS_SQL = """
SELECT org_class, org_id, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS version_count,
       max(last_updated) AS latest_update
FROM (SELECT *, count(*) AS n FROM organization GROUP BY ALL) v
GROUP BY org_class, org_id HAVING count(*) > 1
"""

ORPHAN_ROLES_SQL = """
SELECT * FROM party_role r
WHERE NOT EXISTS (SELECT 1 FROM organization o WHERE o.org_class = r.org_class AND o.org_id = r.org_id)
"""

ROLES_WITHOUT_CONTRACT_SQL = """
SELECT * FROM party_role r
WHERE NOT EXISTS (SELECT 1 FROM contract_stub c
                  WHERE c.contract_class = r.contract_class AND c.contract_id = r.contract_id)
"""

UNKNOWN_CODES_SQL = """
SELECT code_kind, code, count(*)::BIGINT AS use_count FROM (
  SELECT 'contract_status' AS code_kind, status_code AS code FROM contract_stub
  UNION ALL SELECT 'party_type', party_type_code FROM organization
  UNION ALL SELECT 'role', role_code FROM party_role) u
WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM domain_code d WHERE d.code = u.code)
GROUP BY code_kind, code
"""

AMBIGUOUS_DOMAIN_CODES_SQL = """
SELECT code, count(*)::BIGINT AS row_count, list_sort(list_distinct(list(label))) AS labels
FROM domain_code WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
"""

MALFORMED_REFERENCE_NUMBERS_SQL = f"""
SELECT shape, count(*)::BIGINT AS contract_count FROM (
  SELECT CASE
    WHEN reference_number IS NULL THEN 'null'
    WHEN reference_number = 'NULL' THEN 'text_null'
    WHEN regexp_matches(reference_number, '^{_WS}|{_WS}$') THEN 'padded'
    WHEN strpos(reference_number, ':') = 0 THEN 'no_colon'
    WHEN starts_with(reference_number, ':') THEN 'empty_group'
    WHEN ends_with(reference_number, ':')
         AND length(reference_number) - length(replace(reference_number, ':', '')) = 1 THEN 'empty_account'
    WHEN length(reference_number) - length(replace(reference_number, ':', '')) > 1 THEN 'extra_colon'
    ELSE 'group_account' END AS shape
  FROM contract_stub) s
GROUP BY shape
"""

_N = "TRY_CAST(regexp_extract(org_id, '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER)"

INVALID_PARTY_IDS_SQL = f"""
SELECT org_class, org_id,
  CASE WHEN NOT regexp_full_match(org_id, '[+-]?[0-9]+([.][0-9]+)?') THEN 'not_numeric'
       WHEN {_N} IS NULL THEN 'overflow'
       ELSE 'not_positive' END AS reason
FROM organization
WHERE org_id IS NOT NULL AND NOT coalesce({_N} > 0, false)
"""

CONTRACT_DATE_ISSUES_SQL = """
SELECT contract_class, contract_id, start_date, end_date, issue FROM (
  SELECT *, CASE WHEN start_date IS NULL THEN 'start_missing'
                 WHEN s IS NULL THEN 'start_unreadable'
                 WHEN NOT open_end AND e IS NULL THEN 'end_unreadable'
                 WHEN NOT open_end AND e < s THEN 'end_before_start' END AS issue
  FROM (SELECT *,
          CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN TRY_CAST(start_date AS DATE) END AS s,
          CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN TRY_CAST(end_date AS DATE) END AS e,
          (end_date IS NULL OR end_date = 'NULL') AS open_end
        FROM contract_stub) d) x
WHERE issue IS NOT NULL
"""

MASTER_NAME_COLLISIONS_SQL = """
SELECT trim(master_name, ' ') AS master_name, count(*)::BIGINT AS active_rows,
       list_sort(list_distinct(list(org_seq_id))) AS seq_ids
FROM master_org WHERE master_status = 'ACTIVE' AND master_name IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

LOOKUP_KEY_DUPLICATES_SQL = f"""
SELECT group_no, account_no, count(*)::BIGINT AS lookup_rows,
       count(DISTINCT group_name)::BIGINT AS distinct_names, count(group_name)::BIGINT AS named_rows
FROM ({ps.PREPARED_LOOKUP_SQL}) l
WHERE group_no IS NOT NULL AND account_no IS NOT NULL
GROUP BY group_no, account_no HAVING count(*) > 1
"""

LOOKUP_ORPHAN_CODES_SQL = """
SELECT g.group_no, g.account_no, g.org_code,
  CASE WHEN g.org_code IS NULL THEN 'code_null'
       WHEN NOT EXISTS (SELECT 1 FROM master_org m WHERE trim(m.master_name, ' ') = trim(g.org_code, ' '))
       THEN 'no_master' ELSE 'not_active' END AS reason
FROM group_lookup g
WHERE g.org_code IS NULL OR NOT EXISTS (
  SELECT 1 FROM master_org m
  WHERE trim(m.master_name, ' ') = trim(g.org_code, ' ') AND m.master_status = 'ACTIVE')
"""

MASTER_STATUS_VARIANTS_SQL = f"""
SELECT master_status, count(*)::BIGINT AS master_rows FROM master_org
WHERE master_status <> 'ACTIVE'
  AND upper(regexp_replace(master_status, '^{_WS}+|{_WS}+$', '', 'g')) = 'ACTIVE'
GROUP BY master_status
"""

PADDED_LOOKUP_KEYS_SQL = r"""
SELECT source, value, count(*)::BIGINT AS row_count FROM (
  SELECT 'group_lookup.group_no' AS source, group_no AS value FROM group_lookup
  WHERE regexp_matches(trim(group_no, ' '), '^[\t\x{00A0}]|[\t\x{00A0}]$')
  UNION ALL
  SELECT 'group_lookup.account_no', account_no FROM group_lookup
  WHERE regexp_matches(trim(account_no, ' '), '^[\t\x{00A0}]|[\t\x{00A0}]$')
  UNION ALL
  SELECT 'contract_stub.reference_number', reference_number FROM contract_stub
  WHERE regexp_matches(reference_number, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) p
GROUP BY source, value
"""

SHARED_TAX_IDS_SQL = r"""
SELECT tax_id, count(*)::BIGINT AS org_keys,
       list_sort(list(coalesce(org_class, '') || '~' || coalesce(org_id, ''))) AS parties FROM (
  SELECT DISTINCT regexp_replace(tax_id, '[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') AS tax_id, org_class, org_id
  FROM organization) k
WHERE tax_id IS NOT NULL AND tax_id <> '' AND upper(tax_id) <> 'NULL'
GROUP BY tax_id HAVING count(*) > 1
"""

GROUP_ACCOUNT_ROLLUP_SQL = """
WITH l AS (SELECT trim(group_no, ' ') AS group_no, count(DISTINCT trim(account_no, ' '))::BIGINT AS lookup_accounts,
                  count(*)::BIGINT AS lookup_rows
           FROM group_lookup WHERE group_no IS NOT NULL GROUP BY 1),
     c AS (SELECT CASE WHEN strpos(reference_number, ':') = 0 THEN reference_number
                       ELSE substr(reference_number, 1, strpos(reference_number, ':') - 1) END AS group_no,
                  count(*)::BIGINT AS contract_rows
           FROM contract_stub WHERE reference_number IS NOT NULL GROUP BY 1)
SELECT coalesce(l.group_no, c.group_no) AS group_no, coalesce(l.lookup_accounts, 0)::BIGINT AS lookup_accounts,
       coalesce(l.lookup_rows, 0)::BIGINT AS lookup_rows, coalesce(c.contract_rows, 0)::BIGINT AS contract_rows
FROM l FULL JOIN c ON l.group_no = c.group_no
"""

ORG_ROLES_SQL = """
SELECT o.org_class, o.org_id, o.org_name, o.tax_id, o.last_updated, o.party_type_code,
       r.role_code, r.contract_class, r.contract_id
FROM organization o LEFT JOIN party_role r ON o.org_class = r.org_class AND o.org_id = r.org_id
"""

ROLE_CONTRACTS_SQL = """
SELECT r.org_class, r.org_id, r.role_code, r.contract_class, r.contract_id,
       c.start_date, c.end_date, c.status_code, c.reference_number
FROM party_role r LEFT JOIN contract_stub c
  ON r.contract_class = c.contract_class AND r.contract_id = c.contract_id
"""

CONTRACT_STATUS_LABELS_SQL = """
SELECT c.contract_class, c.contract_id, c.status_code, d.label AS contract_status
FROM contract_stub c LEFT JOIN domain_code d ON c.status_code = d.code
"""

MAX_CONTACT_NAME_SQL = """
SELECT org_class, org_id, max(contact_name) AS contact_name, count(*)::BIGINT AS contact_count
FROM point_of_contact GROUP BY org_class, org_id
"""

CONTACTS_VALID_AT_SQL = ps.CONTACTS_VALID_AT_SQL

GUARDED_CONTACTS_SQL = "SELECT * FROM point_of_contact WHERE org_class > '0'"

SPLIT_REFERENCE_NUMBERS_SQL = """
SELECT contract_class, contract_id, reference_number,
  CASE WHEN strpos(reference_number, ':') = 0 THEN reference_number
       ELSE substr(reference_number, 1, strpos(reference_number, ':') - 1) END AS group_no,
  CASE WHEN strpos(reference_number, ':') = 0 THEN ''
       ELSE substr(reference_number, strpos(reference_number, ':') + 1) END AS account_no
FROM contract_stub
"""

ORGANIZATION_PARTY_KEYS_SQL = f"""
SELECT org_class, org_id,
  CASE WHEN org_id IS NULL THEN '' WHEN {_N} > 0 THEN concat_ws('~', org_class, org_id) END AS party_key
FROM organization
"""

CONTACT_BOUNDS_DEFAULTED_SQL = """
SELECT org_class, org_id, contact_name,
  CASE WHEN valid_from = 'NULL' THEN '1800-01-01 00:00:00.000' ELSE valid_from END AS valid_from,
  CASE WHEN valid_to = 'NULL' THEN '2100-01-01 00:00:00.000' ELSE valid_to END AS valid_to,
  last_updated
FROM point_of_contact
"""

CONTACTS_PER_ORG_SQL = f"""
SELECT org_class, org_id, count(*)::BIGINT AS contact_rows, count(DISTINCT contact_name)::BIGINT AS distinct_names,
  count(*) FILTER (WHERE lo <= {ps._AS_OF} AND {ps._AS_OF} <= hi)::BIGINT AS current_rows
FROM ({ps._CONTACT_BOUNDS}) b GROUP BY org_class, org_id
"""

PARTY_TYPE_MIX_SQL = """
SELECT d.label AS party_type, count(*)::BIGINT AS org_rows,
       count(DISTINCT (o.org_class, o.org_id))::BIGINT AS distinct_orgs
FROM organization o LEFT JOIN domain_code d ON o.party_type_code = d.code
GROUP BY d.label
"""

CONTRACTS_BY_STATUS_SQL = """
SELECT d.label AS contract_status, (c.end_date IS NULL OR c.end_date = 'NULL') AS open_ended,
       count(*)::BIGINT AS contract_rows,
       count(DISTINCT (c.contract_class, c.contract_id))::BIGINT AS distinct_contracts
FROM contract_stub c LEFT JOIN domain_code d ON c.status_code = d.code
GROUP BY 1, 2
"""

HEAVY_PARTIES_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY role_rows DESC, org_class ASC NULLS FIRST, org_id ASC NULLS FIRST)::INTEGER
           AS rank, org_class, org_id, role_rows, distinct_contracts
  FROM (SELECT org_class, org_id, count(*)::BIGINT AS role_rows,
               count(DISTINCT CASE WHEN contract_class IS NOT NULL AND contract_id IS NOT NULL
                                   THEN (contract_class, contract_id) END)::BIGINT AS distinct_contracts
        FROM party_role GROUP BY org_class, org_id) k) r
WHERE rank <= 20
"""

CONTACT_NAME_HISTORY_SQL = f"""
SELECT m.as_of, b.org_class, b.org_id, max(b.contact_name) AS contact_name
FROM (SELECT TIMESTAMP '2019-01-01 00:00:00' + to_months(i::INTEGER) AS as_of FROM range(72) t(i)) m
JOIN ({ps._CONTACT_BOUNDS}) b ON b.lo <= m.as_of AND m.as_of <= b.hi
WHERE b.org_class > '0'
GROUP BY m.as_of, b.org_class, b.org_id
"""

CONFORM_SOURCES_SQL = """
SELECT 'organization' AS source, org_class, org_id, org_name, tax_id, last_updated, party_type_code,
       NULL AS role_code, NULL AS contract_class, NULL AS contract_id, NULL AS start_date, NULL AS end_date,
       NULL AS status_code, NULL AS reference_number, NULL AS code, NULL AS label FROM organization
UNION ALL
SELECT 'party_role', org_class, org_id, NULL, NULL, NULL, NULL, role_code, contract_class, contract_id,
       NULL, NULL, NULL, NULL, NULL, NULL FROM party_role
UNION ALL
SELECT 'contract_stub', NULL, NULL, NULL, NULL, NULL, NULL, NULL, contract_class, contract_id, start_date,
       end_date, status_code, reference_number, NULL, NULL FROM contract_stub
UNION ALL
SELECT 'domain_code', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, code, label
FROM domain_code
"""

REJECT_REASONS_SQL = f"""
WITH r AS ({ps.PARTY_RECORDS_SQL}), l AS ({ps.PREPARED_LOOKUP_SQL})
SELECT r.party_key, r.group_no, r.account_no,
  CASE WHEN (SELECT count(l.group_name) FROM l WHERE l.group_no = r.group_no AND l.account_no = r.account_no) > 0
         THEN 'matched'
       WHEN (SELECT count(*) FROM l WHERE l.group_no = r.group_no AND l.account_no = r.account_no) > 0
         THEN 'hit_without_name'
       WHEN (SELECT count(*) FROM l WHERE l.group_no = r.group_no) > 0 THEN 'account_unknown'
       ELSE 'group_unknown' END AS outcome,
  (SELECT count(*) FROM l WHERE l.group_no = r.group_no AND l.account_no = r.account_no)::BIGINT AS lookup_rows,
  (SELECT count(*) FROM l WHERE l.group_no = r.group_no)::BIGINT AS group_rows
FROM r
"""

DROPPED_REJECTS_SQL = ps.DROPPED_REJECTS_SQL

LOOKUP_COVERAGE_BY_GROUP_SQL = f"""
WITH r AS ({ps.PARTY_RECORDS_SQL}),
     m AS ({ps.LOOKUP_MATCHED_SQL}),
     j AS ({ps.LOOKUP_REJECTS_SQL}),
     d AS ({ps.DROPPED_REJECTS_SQL}),
     f AS ({ps.LOOKUP_FALLBACK_SQL}),
     g AS (SELECT DISTINCT group_no FROM r WHERE group_no IS NOT NULL)
SELECT g.group_no,
  (SELECT count(*) FROM r WHERE r.group_no = g.group_no)::BIGINT AS records,
  (SELECT count(*) FROM m WHERE m.group_no = g.group_no)::BIGINT AS matched,
  (SELECT count(*) FROM j WHERE j.group_no = g.group_no)::BIGINT AS rejected,
  (SELECT count(*) FROM d WHERE d.group_no = g.group_no)::BIGINT AS dropped,
  (SELECT count(*) FROM f WHERE f.group_no = g.group_no)::BIGINT AS fallback_rows,
  ((SELECT count(*) FROM m WHERE m.group_no = g.group_no)
   + (SELECT count(*) FROM f WHERE f.group_no = g.group_no))::BIGINT AS output_rows
FROM g
"""

FALLBACK_FANOUT_SQL = f"""
WITH l AS (SELECT group_no, count(*) AS lookup_rows FROM ({ps.PREPARED_LOOKUP_SQL}) p
           WHERE group_no IS NOT NULL GROUP BY group_no),
     j AS (SELECT group_no, count(*) AS rejects FROM ({ps.LOOKUP_REJECTS_SQL}) x GROUP BY group_no)
SELECT l.group_no, l.lookup_rows::BIGINT AS lookup_rows, j.rejects::BIGINT AS rejects,
       (j.rejects * l.lookup_rows)::BIGINT AS fallback_rows,
       (j.rejects * l.lookup_rows - j.rejects)::BIGINT AS extra_rows
FROM l JOIN j ON l.group_no = j.group_no
"""

EXTRACT_RECONCILIATION_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS stage, count(*)::BIGINT AS row_count FROM {t}" for t in ROLES]
    + [
        f"SELECT '{name}', count(*)::BIGINT FROM ({q}) q"
        for name, q in [
            ("party_contracts", ps.PARTY_CONTRACTS_SQL),
            ("current_contacts", ps.CURRENT_CONTACTS_SQL),
            ("party_records", ps.PARTY_RECORDS_SQL),
            ("prepared_lookup", ps.PREPARED_LOOKUP_SQL),
            ("lookup_exact", ps.LOOKUP_EXACT_SQL),
            ("lookup_matched", ps.LOOKUP_MATCHED_SQL),
            ("lookup_rejects", ps.LOOKUP_REJECTS_SQL),
            ("dropped_rejects", ps.DROPPED_REJECTS_SQL),
            ("lookup_fallback", ps.LOOKUP_FALLBACK_SQL),
            ("party_extract", ps.PARTY_EXTRACT_SQL),
        ]
    ]
)

ORGANIZATIONS_DROPPED_SQL = f"""
WITH r AS ({ps.PARTY_RECORDS_SQL}),
     known AS (SELECT DISTINCT group_no FROM ({ps.PREPARED_LOOKUP_SQL}) l WHERE group_no IS NOT NULL),
     o AS (SELECT DISTINCT org_class, org_id FROM organization)
SELECT o.org_class, o.org_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM party_role p WHERE p.org_class = o.org_class AND p.org_id = o.org_id)
         THEN 'no_role'
       WHEN NOT EXISTS (SELECT 1 FROM party_role p JOIN contract_stub c
                          ON p.contract_class = c.contract_class AND p.contract_id = c.contract_id
                        WHERE p.org_class = o.org_class AND p.org_id = o.org_id) THEN 'no_contract'
       WHEN NOT EXISTS (SELECT 1 FROM r WHERE r.org_class = o.org_class AND r.org_id = o.org_id)
         THEN 'no_reference'
       ELSE 'group_unknown' END AS reason
FROM o
WHERE NOT EXISTS (SELECT 1 FROM r JOIN known k ON r.group_no = k.group_no
                  WHERE r.org_class = o.org_class AND r.org_id = o.org_id)
"""

_FIELD_LIST = ", ".join(_FIELDS)

RECORDS_PER_PARTY_SQL = f"""
SELECT party_key, sum(n)::BIGINT AS record_count, count(*)::BIGINT AS distinct_records,
       sum(CASE WHEN group_name IS NULL THEN n ELSE 0 END)::BIGINT AS fallback_records
FROM (SELECT {_FIELD_LIST}, count(*) AS n FROM ({ps.PARTY_MASTER_FIELDS_SQL}) f GROUP BY ALL) c
GROUP BY party_key
"""

PROFILE_DIFFERENCE_SQL = f"""
SELECT {_FIELD_LIST}, greatest(sum(a) - sum(b), 0)::BIGINT AS only_written,
       greatest(sum(b) - sum(a), 0)::BIGINT AS only_corrected
FROM (SELECT *, 1 AS a, 0 AS b FROM ({ps.PARTY_MASTER_FIELDS_SQL}) x
      UNION ALL SELECT *, 0, 1 FROM ({ps.PARTY_MASTER_FIELDS_CORRECTED_SQL}) y) t
GROUP BY ALL HAVING sum(a) <> sum(b)
"""

DELIMITER_COLLISIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS field, {c} AS value, count(*)::BIGINT AS row_count
FROM ({ps.PARTY_MASTER_FIELDS_SQL}) f WHERE strpos({c}, '|') > 0 GROUP BY {c}"""
    for c in _FIELDS
)

PREVIEW_RECORDS_SQL = f"SELECT record FROM ({ps.PARTY_EXTRACT_SQL}) r ORDER BY record LIMIT 5"

RECORD_FIELDS_BACK_SQL = f"""
SELECT record, {", ".join(f"CASE WHEN len(p) = 18 THEN p[{i + 1}] END AS {c}" for i, c in enumerate(_FIELDS))},
       len(p) = 18 AS split_ok
FROM (SELECT record, string_split(record, '|') AS p FROM ({ps.PARTY_EXTRACT_CORRECTED_SQL}) r) s
"""

CONTACT_CLASS_DEFAULTED_SQL = """
SELECT coalesce(org_class, '0') AS org_class, org_id, contact_name, valid_from, valid_to, last_updated FROM point_of_contact
"""

CONTACT_QUARANTINE_SQL = f"""
SELECT org_class, org_id, contact_name, valid_from, valid_to, last_updated,
  CASE WHEN NOT coalesce(org_class > '0', false) THEN 'class_guard'
       WHEN lo IS NULL THEN 'from_unreadable'
       WHEN hi IS NULL THEN 'to_unreadable'
       WHEN lo > hi AND valid_from <> 'NULL' AND valid_to <> 'NULL' THEN 'interval_reversed' END AS quarantine_reason
FROM ({ps._CONTACT_BOUNDS}) b
"""

READ_EXTRACT_CSV_SQL = "SELECT * FROM organization"

CURRENT_CONTACTS_STREAM_SQL = ps.CURRENT_CONTACTS_CORRECTED_SQL

CONTACT_COVERAGE_AT_SQL = f"""
WITH k AS (SELECT DISTINCT d.label AS party_type, o.org_class, o.org_id
           FROM (SELECT DISTINCT org_class, org_id, party_type_code FROM organization) o
           LEFT JOIN domain_code d ON o.party_type_code = d.code)
SELECT k.party_type, count(*)::BIGINT AS org_keys, count(c.contact_name)::BIGINT AS with_contact,
       count(c.contact_name) / count(*) AS contact_share
FROM k LEFT JOIN ({ps.CURRENT_CONTACTS_CORRECTED_SQL}) c ON k.org_class = c.org_class AND k.org_id = c.org_id
GROUP BY k.party_type
"""
