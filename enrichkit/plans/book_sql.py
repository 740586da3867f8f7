"""DuckDB SQL that states, as plainly as possible, what reports on contracts and organisations return."""

CONTRACTS_IN_FORCE_SQL = r"""
WITH months AS (
  SELECT unnest(generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month
),
contracts AS (
  SELECT contract_class, contract_id,
    split_part(reference_number, ':', 1) AS group_no,
    CASE WHEN contains(reference_number, ':') THEN substr(reference_number, instr(reference_number, ':') + 1) ELSE '' END AS account_no,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(start_date AS DATE) END AS first_day,
    CASE WHEN end_date IS NULL OR end_date = 'NULL' THEN DATE '9999-12-31'
         WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(end_date AS DATE) END AS last_day
  FROM contract_stub
),
lookup AS (
  SELECT trim(group_no, ' ') AS group_no, trim(account_no, ' ') AS account_no,
    group_name, market_segment, benefit_office, bill_state, rating_state
  FROM group_lookup
),
exact AS (SELECT DISTINCT group_no, account_no, market_segment, TRUE AS found FROM lookup),
representative AS (
  SELECT group_no, market_segment FROM lookup
  QUALIFY row_number() OVER (PARTITION BY group_no ORDER BY account_no NULLS LAST, group_name NULLS LAST,
    market_segment NULLS LAST, benefit_office NULLS LAST, bill_state NULLS LAST, rating_state NULLS LAST) = 1
)
SELECT month, CASE WHEN e.found THEN e.market_segment ELSE r.market_segment END AS market_segment,
  count(DISTINCT (contract_class, contract_id)) AS contracts, count(DISTINCT c.group_no) AS groups
FROM months
JOIN contracts c ON month BETWEEN first_day AND last_day
LEFT JOIN exact e ON c.group_no = e.group_no AND c.account_no = e.account_no
LEFT JOIN representative r ON c.group_no = r.group_no
GROUP BY ALL
"""

REFERENCE_REPAIRS_SQL = r"""
WITH refs AS (
  SELECT reference_number, split_part(reference_number, ':', 1) AS group_no,
    CASE WHEN contains(reference_number, ':') THEN substr(reference_number, instr(reference_number, ':') + 1) ELSE '' END AS account_no,
    count(*) AS contract_rows
  FROM contract_stub WHERE reference_number IS NOT NULL GROUP BY ALL
),
corrected AS (
  SELECT reference_number, regexp_replace(group_no, '[\s\v\x{85}\p{Z}]', '', 'g') AS group_no,
    split_part(regexp_replace(account_no, '[\s\v\x{85}\p{Z}]', '', 'g'), ':', 1) AS account_no, contract_rows
  FROM refs
  WHERE NOT EXISTS (FROM group_lookup g WHERE trim(g.group_no, ' ') = refs.group_no AND trim(g.account_no, ' ') = refs.account_no)
)
SELECT * FROM corrected c
WHERE EXISTS (
  FROM group_lookup g WHERE regexp_replace(g.group_no, '[\s\v\x{85}\p{Z}]', '', 'g') = c.group_no
    AND regexp_replace(g.account_no, '[\s\v\x{85}\p{Z}]', '', 'g') = c.account_no)
"""

ORGANIZATION_HISTORY_SQL = r"""
WITH timed AS (
  SELECT org_class, org_id, org_name, tax_id, start_date, party_type_code,
    CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?')
         THEN TRY_CAST(last_updated AS TIMESTAMP) END AS known_from
  FROM organization
),
versions AS (
  SELECT * FROM timed
  QUALIFY row_number() OVER (PARTITION BY org_class, org_id, known_from ORDER BY org_name DESC NULLS LAST,
    tax_id DESC NULLS LAST, start_date DESC NULLS LAST, party_type_code DESC NULLS LAST) = 1
),
changes AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY org_class, org_id ORDER BY known_from NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR (org_name, tax_id, start_date, party_type_code)
    IS DISTINCT FROM lag((org_name, tax_id, start_date, party_type_code)) OVER w
)
SELECT org_class, org_id, org_name, tax_id, start_date, party_type_code, known_from,
  lead(known_from) OVER w AS known_to, lead(known_from) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY org_class, org_id ORDER BY known_from NULLS FIRST)
"""

PARTY_RELATIONSHIPS_SQL = """
WITH members AS (
  SELECT DISTINCT contract_class, contract_id, org_class, org_id, role_code
  FROM party_role WHERE contract_class IS NOT NULL AND contract_id IS NOT NULL
)
SELECT a.org_class, a.org_id, a.role_code, b.org_class AS other_class, b.org_id AS other_id, b.role_code AS other_role,
  count(*) AS contracts
FROM members a JOIN members b USING (contract_class, contract_id)
WHERE a.org_class <> b.org_class OR a.org_id <> b.org_id
GROUP BY ALL
"""
