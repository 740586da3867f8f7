"""Data-quality reports on the seven extracts the master party job reads.

Each report explains a way the job's output can silently lose, multiply or
garble rows: repeated rows and keys, references to missing rows, unknown or
ambiguous codes, keys that do not parse, and white space that breaks matches.
All are aggregations over the inputs, partially aggregated before any shuffle
so that hot keys and large groups of copies cost one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.columns import (
    parse_timestamp,
    INTEGER_ID_SHAPE,
    OPEN_END,
    OPEN_START,
    TEXT_NULL,
    composite_key,
    integer_part,
    interval_bound,
    is_blank,
    is_padded,
    split_prefix,
    remove_white_space,
    strip_white,
    trim_spaces,
)
from enrichkit.operators.joins import bounded_broadcast, without_partner
from enrichkit.plans.party import HotKeys, PartyInputs
from enrichkit.plans.schema import CONTRACT_KEY, ORG_KEY, ROLES
from enrichkit.session import DEFAULT_SKEW, SkewSettings


def _long(c: Column) -> Column:
    return c.cast("bigint")


def _cells(table: str, df: DataFrame) -> DataFrame:
    """One row per cell: (table_name, column_name, value)."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    )
    return df.select(F.lit(table).alias("table_name"), cells.alias("cell")).select(
        "table_name", "cell.column_name", "cell.value"
    )


def all_cells(tables: Mapping[str, DataFrame], roles: Sequence[str] = ROLES) -> DataFrame:
    """Every cell of the given tables as (table_name, column_name, value) rows."""
    out = None
    for role in roles:
        part = _cells(role, tables[role])
        out = part if out is None else out.unionByName(part)
    return out


def input_column_profile(tables: Mapping[str, DataFrame], roles: Sequence[str] = ROLES) -> DataFrame:
    """Per (table, column): rows, SQL NULLs, text NULLs, blanks, padded, distinct values, longest value.

    Cells are first counted per distinct value (partially aggregated before
    the shuffle, so a value repeated across a huge column costs one row per
    task); every measure is then a sum or maximum over those value counts,
    with each value's tests evaluated once instead of once per cell.
    """
    per_value = all_cells(tables, roles).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    value, n = F.col("value"), F.col("_n")
    text_null = F.upper(trim_spaces(value)) == F.lit(TEXT_NULL)

    def rows_where(cond: Column) -> Column:
        return _long(F.sum(F.when(cond, n).otherwise(0)))

    return per_value.groupBy("table_name", "column_name").agg(
        _long(F.sum(n)).alias("row_count"),
        rows_where(value.isNull()).alias("null_count"),
        rows_where(text_null).alias("text_null_count"),
        rows_where(is_blank(value)).alias("blank_count"),
        rows_where(is_padded(value)).alias("padded_count"),
        _long(F.count(value)).alias("distinct_count"),
        F.max(F.char_length(value)).cast("int").alias("max_length"),
    )


def duplicate_rows_report(tables: Mapping[str, DataFrame], roles: Sequence[str] = ROLES) -> DataFrame:
    """Per table: rows, distinct rows (NULL equals NULL), repeated rows, largest number of copies."""
    out = None
    for role in roles:
        df = tables[role]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        part = copies.agg(
            F.coalesce(_long(F.sum("_n")), F.lit(0).cast("bigint")).alias("row_count"),
            _long(F.count(F.lit(1))).alias("distinct_rows"),
            F.coalesce(_long(F.max("_n")), F.lit(0).cast("bigint")).alias("max_copies"),
        ).select(
            F.lit(role).alias("table_name"),
            "row_count",
            "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
            "max_copies",
        )
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_org_keys(organization: DataFrame) -> DataFrame:
    """Organisation keys held by more than one distinct organisation row."""
    versions = organization.groupBy(*organization.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*ORG_KEY)
        .agg(
            _long(F.sum("_n")).alias("row_count"),
            _long(F.count(F.lit(1))).alias("version_count"),
            F.max("last_updated").alias("latest_update"),
        )
        .where(F.col("version_count") > 1)
    )


def orphan_roles(inputs: PartyInputs, hot: HotKeys | None = None, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Roles whose organisation key matches no organisation row (NULL parts never match)."""
    hot_org = hot.org if hot is not None else None
    return without_partner(inputs.party_role, inputs.organization, list(ORG_KEY), hot_org, skew)


def roles_without_contract(inputs: PartyInputs) -> DataFrame:
    """Roles whose contract key matches no contract row (NULL parts never match)."""
    return without_partner(inputs.party_role, inputs.contract_stub, list(CONTRACT_KEY))


def unknown_codes(inputs: PartyInputs, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Codes used for status, party type or role that the code table lacks, with use counts.

    Uses are counted per (kind, code) first, so the anti join with the code
    table sees one row per distinct code.
    """
    used = (
        inputs.contract_stub.select(F.lit("contract_status").alias("code_kind"), F.col("status_code").alias("code"))
        .unionByName(
            inputs.organization.select(F.lit("party_type").alias("code_kind"), F.col("party_type_code").alias("code"))
        )
        .unionByName(inputs.party_role.select(F.lit("role").alias("code_kind"), F.col("role_code").alias("code")))
        .where(F.col("code").isNotNull())
        .groupBy("code_kind", "code")
        .agg(_long(F.count(F.lit(1))).alias("use_count"))
    )
    known = inputs.domain_code.select("code").where(F.col("code").isNotNull()).distinct()
    small = bounded_broadcast(known, skew.broadcast_rows)
    return used.join(small if small is not None else known, "code", "left_anti").select("code_kind", "code", "use_count")


def ambiguous_domain_codes(domain: DataFrame) -> DataFrame:
    """Codes listed more than once in the code table, with their sorted distinct labels."""
    return (
        domain.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(_long(F.count(F.lit(1))).alias("row_count"), F.array_sort(F.collect_set("label")).alias("labels"))
        .where(F.col("row_count") > 1)
    )


def reference_shape(c: Column) -> Column:
    """Classify a reference number: null, text_null, padded, no_colon, empty_group,
    empty_account, extra_colon or group_account (first that applies)."""
    colons = F.char_length(c) - F.char_length(F.regexp_replace(c, ":", ""))
    return (
        F.when(c.isNull(), "null")
        .when(c == F.lit(TEXT_NULL), "text_null")
        .when(c.rlike("^[ \\t\\u00a0]|[ \\t\\u00a0]\\z"), "padded")
        .when(colons == 0, "no_colon")
        .when(c.startswith(":"), "empty_group")
        .when((colons == 1) & c.endswith(":"), "empty_account")
        .when(colons > 1, "extra_colon")
        .otherwise("group_account")
    )


def malformed_reference_numbers(contracts: DataFrame) -> DataFrame:
    """Contract counts per reference-number shape."""
    return (
        contracts.select(reference_shape(F.col("reference_number")).alias("shape"))
        .groupBy("shape")
        .agg(_long(F.count(F.lit(1))).alias("contract_count"))
    )


def invalid_party_ids(organization: DataFrame) -> DataFrame:
    """Organisation rows whose id gives no party key, with the reason."""
    org_id = F.col("org_id")
    reason = (
        F.when(~org_id.rlike(INTEGER_ID_SHAPE), "not_numeric")
        .when(integer_part(org_id).isNull(), "overflow")
        .when(integer_part(org_id) <= 0, "not_positive")
    )
    return organization.where(composite_key("org_class", "org_id").isNull()).select(
        "org_class", "org_id", reason.alias("reason")
    )


def readable_date(c: Column) -> Column:
    """The text as a date if it is exactly yyyy-MM-dd and a real calendar date."""
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), c.try_cast("date"))


def contract_date_issues(contracts: DataFrame) -> DataFrame:
    """Contracts with a missing or unreadable start, an unreadable end, or an end before the start."""
    start, end = F.col("start_date"), F.col("end_date")
    open_end = end.isNull() | (end == F.lit(TEXT_NULL))
    issue = (
        F.when(start.isNull(), "start_missing")
        .when(readable_date(start).isNull(), "start_unreadable")
        .when(~open_end & readable_date(end).isNull(), "end_unreadable")
        .when(~open_end & (readable_date(end) < readable_date(start)), "end_before_start")
    )
    return contracts.select(*CONTRACT_KEY, "start_date", "end_date", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def master_name_collisions(master: DataFrame) -> DataFrame:
    """Trimmed master names held by more than one exactly-ACTIVE master row."""
    active = master.where((F.col("master_status") == F.lit("ACTIVE")) & F.col("master_name").isNotNull())
    names = active.select(trim_spaces("master_name").alias("master_name"), "org_seq_id")
    counts = names.groupBy("master_name").agg(_long(F.count(F.lit(1))).alias("active_rows"))
    seq_ids = (
        names.where(F.col("org_seq_id").isNotNull())
        .distinct()
        .groupBy("master_name")
        .agg(F.array_sort(F.collect_list("org_seq_id")).alias("seq_ids"))
    )
    return (
        counts.where(F.col("active_rows") > 1)
        .join(seq_ids, "master_name", "left")
        .select("master_name", "active_rows", F.coalesce("seq_ids", F.array().cast("array<string>")).alias("seq_ids"))
    )


def lookup_key_duplicates(prepared: DataFrame) -> DataFrame:
    """Trimmed (group, account) pairs with more than one prepared lookup row."""
    return (
        prepared.where(F.col("group_no").isNotNull() & F.col("account_no").isNotNull())
        .groupBy("group_no", "account_no")
        .agg(
            _long(F.count(F.lit(1))).alias("lookup_rows"),
            _long(F.count_distinct("group_name")).alias("distinct_names"),
            _long(F.count("group_name")).alias("named_rows"),
        )
        .where(F.col("lookup_rows") > 1)
    )


def lookup_orphan_codes(inputs: PartyInputs) -> DataFrame:
    """Lookup rows whose organisation code finds no exactly-ACTIVE master of the same trimmed name."""
    masters = (
        inputs.master_org.where(F.col("master_name").isNotNull())
        .groupBy(trim_spaces("master_name").alias("_name"))
        .agg(F.max((F.col("master_status") == F.lit("ACTIVE")).cast("int")).alias("_active"))
    )
    lookup = inputs.group_lookup
    coded = lookup.where(F.col("org_code").isNotNull())
    joined = coded.join(masters, trim_spaces(coded["org_code"]) == F.col("_name"), "left")
    reason = F.when(F.col("_name").isNull(), "no_master").when(F.coalesce(F.col("_active"), F.lit(0)) == 0, "not_active")
    with_master = joined.select("group_no", "account_no", "org_code", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    uncoded = lookup.where(F.col("org_code").isNull()).select(
        "group_no", "account_no", "org_code", F.lit("code_null").alias("reason")
    )
    return with_master.unionByName(uncoded)


def master_status_variants(master: DataFrame) -> DataFrame:
    """Status values that read ACTIVE after trimming white space and folding case, but are not exactly it."""
    status = F.col("master_status")
    return (
        master.where((status != F.lit("ACTIVE")) & (F.upper(strip_white(status)) == F.lit("ACTIVE")))
        .groupBy("master_status")
        .agg(_long(F.count(F.lit(1))).alias("master_rows"))
    )


def padded_lookup_keys(inputs: PartyInputs) -> DataFrame:
    """Key values carrying white space the job does not remove."""
    lookup_pad = "^[\\t\\u00a0]|[\\t\\u00a0]\\z"
    parts = [
        inputs.group_lookup.select(F.lit("group_lookup.group_no").alias("source"), F.col("group_no").alias("value"))
        .where(trim_spaces("value").rlike(lookup_pad)),
        inputs.group_lookup.select(F.lit("group_lookup.account_no").alias("source"), F.col("account_no").alias("value"))
        .where(trim_spaces("value").rlike(lookup_pad)),
        inputs.contract_stub.select(
            F.lit("contract_stub.reference_number").alias("source"), F.col("reference_number").alias("value")
        ).where(F.col("value").rlike(r"^\p{IsWhite_Space}|\p{IsWhite_Space}\z")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.groupBy("source", "value").agg(_long(F.count(F.lit(1))).alias("row_count"))


def shared_tax_ids(organization: DataFrame) -> DataFrame:
    """Normalised tax ids carried by more than one organisation key, with the sorted keys."""
    tax = F.replace(remove_white_space("tax_id"), F.lit("-"), F.lit(""))
    party = F.concat(F.coalesce("org_class", F.lit("")), F.lit("~"), F.coalesce("org_id", F.lit("")))
    keys = (
        organization.select(tax.alias("tax_id"), *ORG_KEY)
        .where(F.col("tax_id").isNotNull() & (F.col("tax_id") != "") & (F.upper("tax_id") != F.lit(TEXT_NULL)))
        .distinct()
    )
    return (
        keys.groupBy("tax_id")
        .agg(_long(F.count(F.lit(1))).alias("org_keys"), F.array_sort(F.collect_list(party)).alias("parties"))
        .where(F.col("org_keys") > 1)
    )


def group_account_rollup(inputs: PartyInputs) -> DataFrame:
    """Per group number from the lookup or the contracts: known accounts, lookup rows, referencing contracts."""
    lookup = (
        inputs.group_lookup.select(trim_spaces("group_no").alias("group_no"), trim_spaces("account_no").alias("acct"))
        .where(F.col("group_no").isNotNull())
        .groupBy("group_no")
        .agg(_long(F.count_distinct("acct")).alias("lookup_accounts"), _long(F.count(F.lit(1))).alias("lookup_rows"))
    )
    contracts = (
        inputs.contract_stub.select(split_prefix("reference_number").alias("group_no"))
        .where(F.col("group_no").isNotNull())
        .groupBy("group_no")
        .agg(_long(F.count(F.lit(1))).alias("contract_rows"))
    )
    zero = F.lit(0).cast("bigint")
    return lookup.join(contracts, "group_no", "full").select(
        "group_no",
        F.coalesce("lookup_accounts", zero).alias("lookup_accounts"),
        F.coalesce("lookup_rows", zero).alias("lookup_rows"),
        F.coalesce("contract_rows", zero).alias("contract_rows"),
    )


def contact_quarantine(contacts: DataFrame) -> DataFrame:
    """Every contact row with the reason it cannot be used by the validity logic (NULL if clean).

    Reasons, first that applies: ``class_guard`` (class does not sort after
    ``'0'``), ``from_unreadable`` / ``to_unreadable`` (a bound that is neither
    open nor a readable timestamp), ``interval_reversed`` (both are dates, the start
    after the end).
    """
    lo = interval_bound("valid_from", OPEN_START)
    hi = interval_bound("valid_to", OPEN_END)
    guard = F.col("org_class") > F.lit("0")
    # An open bound is never on the wrong side of the other.
    dated = parse_timestamp("valid_from").isNotNull() & parse_timestamp("valid_to").isNotNull()
    reason = (
        F.when(~F.coalesce(guard, F.lit(False)), "class_guard")
        .when(lo.isNull(), "from_unreadable")
        .when(hi.isNull(), "to_unreadable")
        .when(dated & (lo > hi), "interval_reversed")
    )
    return contacts.select(*contacts.columns, reason.alias("quarantine_reason"))


def write_contact_quarantine(classified: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean contacts and quarantined contacts (with their reason) as two Parquet tables.

    Classification is a per-row projection of the scan, so each write re-reads
    the contacts with its own filter instead of holding them in memory.
    """
    reason = F.col("quarantine_reason")
    classified.where(reason.isNull()).drop("quarantine_reason").write.mode("overwrite").parquet(clean_path)
    classified.where(reason.isNotNull()).write.mode("overwrite").parquet(quarantine_path)
