"""Single-stage views and summaries of the party inputs and outputs.

These expose the job's building blocks one at a time (joins, decoding, key
derivation, contact validity) and summarise volumes that drive the job's
cost: roles per organisation, contracts per status, contacts per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.functions.columns import (
    default_null,
    OPEN_END,
    OPEN_START,
    TEXT_NULL,
    as_of_between,
    composite_key,
    interval_bound,
    replace_sentinel,
)
from enrichkit.operators.joins import attach, decode, salted_join
from enrichkit.operators.lookup import row_copies
from enrichkit.operators.rows import key_guard, valid_at
from enrichkit.operators.shape import conform, split_fields, split_once
from enrichkit.plans import party
from enrichkit.plans.party import HotKeys, PartyInputs
from enrichkit.plans.quality import all_cells
from enrichkit.plans.schema import CONTRACT_KEY, DEFAULT_AS_OF, MASTER_FIELDS, ORG_KEY, ROLES, header_mapping
from enrichkit.session import DEFAULT_SKEW, SkewSettings

def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _long(c: Column) -> Column:
    return c.cast("bigint")


# --- single stages ----------------------------------------------------------------


def org_roles(inputs: PartyInputs, hot: HotKeys | None = None, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Organisations with their roles on the (class, id) key; organisations without roles kept."""
    hot = party._hot(inputs, hot, skew)
    org = inputs.organization.select("org_class", "org_id", "org_name", "tax_id", "last_updated", "party_type_code")
    roles = inputs.party_role.select(*ORG_KEY, "role_code", *CONTRACT_KEY)
    return attach(org, roles, list(ORG_KEY), hot.org, skew)


def role_contracts(inputs: PartyInputs) -> DataFrame:
    """Roles with their contracts on the (class, id) contract key; roles without contracts kept."""
    roles = inputs.party_role.select(*ORG_KEY, "role_code", *CONTRACT_KEY)
    contracts = inputs.contract_stub.select(*CONTRACT_KEY, "start_date", "end_date", "status_code", "reference_number")
    return salted_join(roles, contracts, list(CONTRACT_KEY), "left").select(
        *ORG_KEY, "role_code", *CONTRACT_KEY, "start_date", "end_date", "status_code", "reference_number"
    )


def contract_status_labels(inputs: PartyInputs, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Each contract with its status code decoded through the code table."""
    contracts = inputs.contract_stub.select(*CONTRACT_KEY, "status_code", "end_date")
    decoded = decode(contracts, inputs.domain_code, {"status_code": "contract_status"}, skew=skew)
    return decoded.select(*CONTRACT_KEY, "status_code", "contract_status")


def max_contact_name(contacts: DataFrame) -> DataFrame:
    """Greatest contact name (binary order) and row count per organisation key, regardless of validity."""
    return contacts.groupBy(*ORG_KEY).agg(
        F.max("contact_name").alias("contact_name"), _long(F.count(F.lit(1))).alias("contact_count")
    )


def contacts_valid_at(contacts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Contacts whose validity interval contains ``as_of`` (open ends for missing bounds)."""
    return valid_at(contacts, "valid_from", "valid_to", as_of)


def guarded_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts whose class sorts after ``'0'`` as text."""
    return key_guard(contacts, "org_class")


def split_reference_numbers(contracts: DataFrame) -> DataFrame:
    """Each contract's reference number split into group and account at the first colon."""
    return split_once(contracts.select(*CONTRACT_KEY, "reference_number"), "reference_number", ("group_no", "account_no"))


def organization_party_keys(organization: DataFrame) -> DataFrame:
    """Each organisation row with its derived party key."""
    return organization.select(*ORG_KEY, composite_key("org_class", "org_id").alias("party_key"))


def contact_class_defaulted(contacts: DataFrame) -> DataFrame:
    """Contacts with a missing organisation class set to ``'0'``, the class of no organisation."""
    return contacts.withColumn("org_class", default_null("org_class", "0"))


def contact_bounds_defaulted(contacts: DataFrame) -> DataFrame:
    """Contacts with the text ``NULL`` in their bounds replaced by far-past and far-future defaults."""
    return contacts.withColumns(
        {
            "valid_from": replace_sentinel("valid_from", OPEN_START),
            "valid_to": replace_sentinel("valid_to", OPEN_END),
        }
    )


def conform_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The organisation, role, contract and code extracts mapped to working names, in one table.

    Each source keeps only the columns the job uses (the organisation's start
    date is dropped); columns a source lacks are NULL; ``source`` names it.
    """
    used = {
        "organization": ("org_class", "org_id", "org_name", "tax_id", "last_updated", "party_type_code"),
        "party_role": ("org_class", "org_id", "role_code", "contract_class", "contract_id"),
        "contract_stub": ("contract_class", "contract_id", "start_date", "end_date", "status_code", "reference_number"),
        "domain_code": ("code", "label"),
    }
    columns = (
        "org_class", "org_id", "org_name", "tax_id", "last_updated", "party_type_code", "role_code",
        "contract_class", "contract_id", "start_date", "end_date", "status_code", "reference_number", "code", "label",
    )
    out = None
    for role, names in used.items():
        mapping = {n: src for n, src in header_mapping(role).items() if n in names}
        part = conform(tables[role], mapping, role)
        part = part.select(
            F.lit(role).alias("source"),
            *[F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in columns],
        )
        out = part if out is None else out.unionByName(part)
    return out


# --- summaries ---------------------------------------------------------------------


def contacts_per_org(contacts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per organisation key: contact rows, distinct names and rows current at ``as_of``."""
    current = as_of_between(interval_bound("valid_from", OPEN_START), interval_bound("valid_to", OPEN_END), as_of)
    return contacts.groupBy(*ORG_KEY).agg(
        _long(F.count(F.lit(1))).alias("contact_rows"),
        _long(F.count_distinct("contact_name")).alias("distinct_names"),
        _long(F.sum(F.when(current, 1).otherwise(0))).alias("current_rows"),
    )


def party_type_mix(inputs: PartyInputs, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Organisation rows and distinct organisation keys per decoded party type."""
    org = inputs.organization.select(*ORG_KEY, "party_type_code")
    decoded = decode(org, inputs.domain_code, {"party_type_code": "party_type"}, skew=skew)
    return decoded.groupBy("party_type").agg(
        _long(F.count(F.lit(1))).alias("org_rows"),
        _long(F.count_distinct(F.struct(*ORG_KEY))).alias("distinct_orgs"),
    )


def contracts_by_status(inputs: PartyInputs, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Contract rows and distinct contracts per decoded status and open-endedness."""
    contracts = inputs.contract_stub.select(*CONTRACT_KEY, "status_code", "end_date")
    decoded = decode(contracts, inputs.domain_code, {"status_code": "contract_status"}, skew=skew)
    open_ended = F.col("end_date").isNull() | (F.col("end_date") == F.lit(TEXT_NULL))
    return decoded.groupBy("contract_status", open_ended.alias("open_ended")).agg(
        _long(F.count(F.lit(1))).alias("contract_rows"),
        _long(F.count_distinct(F.struct(*CONTRACT_KEY))).alias("distinct_contracts"),
    )


def heavy_parties(roles: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` organisation keys with the most role rows (ties: class, then id, NULLs first)."""
    per_key = roles.groupBy(*ORG_KEY).agg(
        _long(F.count(F.lit(1))).alias("role_rows"),
        _long(F.count_distinct(*CONTRACT_KEY)).alias("distinct_contracts"),
    )
    order = [F.col("role_rows").desc(), F.col("org_class").asc_nulls_first(), F.col("org_id").asc_nulls_first()]
    top = per_key.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *top.columns)


def contact_name_history(
    contacts: DataFrame, first_month: str = "2019-01", last_month: str = "2024-12"
) -> DataFrame:
    """Per month start from ``first_month`` to ``last_month``: the corrected current contact per key.

    Each guarded contact row is turned into the range of month starts its
    validity interval covers (clipped to the months asked for).  Rows with the
    same key and range are merged first (greatest name), so that a key has at most
    one range for each pair of months, however many contacts it has.  The ranges of a
    key then meet in one row, which yields its months: only ranges are shuffled, never
    the much larger number of months.
    """
    fy, fm = (int(x) for x in first_month.split("-"))
    ly, lm = (int(x) for x in last_month.split("-"))
    first_idx, last_idx = fy * 12 + fm - 1, ly * 12 + lm - 1

    def month_index(ts: Column) -> Column:
        return F.year(ts) * 12 + F.month(ts) - 1

    bounds = key_guard(contacts, "org_class").select(
        *ORG_KEY,
        "contact_name",
        interval_bound("valid_from", OPEN_START).alias("_lo"),
        interval_bound("valid_to", OPEN_END).alias("_hi"),
    ).where(F.col("_lo").isNotNull() & F.col("_hi").isNotNull())
    lo, hi = F.col("_lo"), F.col("_hi")
    at_month_start = (F.dayofmonth(lo) == 1) & (F.date_trunc("day", lo) == lo)
    ranges = bounds.select(
        *ORG_KEY,
        "contact_name",
        F.greatest(F.when(at_month_start, month_index(lo)).otherwise(month_index(lo) + 1), F.lit(first_idx)).alias(
            "_start"
        ),
        F.least(month_index(hi), F.lit(last_idx)).alias("_end"),
    ).where(F.col("_start") <= F.col("_end"))
    merged = ranges.groupBy(*ORG_KEY, "_start", "_end").agg(F.max("contact_name").alias("contact_name"))
    per_key = merged.groupBy(*ORG_KEY).agg(F.collect_list(F.struct("_start", "_end", "contact_name")).alias("_ranges"))

    def names_at(month: Column) -> Column:
        covering = F.filter("_ranges", lambda r: (r["_start"] <= month) & (month <= r["_end"]))
        return F.struct(month.alias("_m"), F.transform(covering, lambda r: r["contact_name"]).alias("_names"))

    months = per_key.select(*ORG_KEY, F.inline(F.transform(F.sequence(F.lit(first_idx), F.lit(last_idx)), names_at)))
    per_month = months.where(F.size("_names") > 0).select("_m", *ORG_KEY, F.array_max("_names").alias("contact_name"))
    as_of = F.make_timestamp(
        F.floor(F.col("_m") / 12).cast("int"),
        (F.col("_m") % 12 + 1).cast("int"),
        F.lit(1),
        F.lit(0),
        F.lit(0),
        F.lit(0).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return per_month.select(as_of.alias("as_of"), *ORG_KEY, "contact_name")


def record_fields_back(records: DataFrame) -> DataFrame:
    """Fixed-position records split back into their 18 fields (NULL fields when the split is ambiguous)."""
    return split_fields(records, "record", MASTER_FIELDS, "|", "split_ok")


def input_profile_approx(tables: Mapping[str, DataFrame], roles: Sequence[str] = ROLES, lg_config_k: int = 16) -> DataFrame:
    """Per (table, column): exact rows, approximate distinct values and the top value's share.

    Distinct values come from an HLL sketch (exact while small, about 0.4%
    relative error at ``lg_config_k=16``) and the top value from a sketch of
    frequent items; both cover every row.  Tasks shuffle one sketch of each kind
    per column.  The share is among values that are not NULL, and NULL without any.
    """
    # The distinct-value sketch passes over empty text, so every value gets a character in front.
    marked = F.concat(F.lit("="), F.col("value"))
    profiled = all_cells(tables, roles).groupBy("table_name", "column_name").agg(
        _long(F.count(F.lit(1))).alias("row_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_config_k)), _zero()).cast("double").alias("approx_distinct"),
        F.count("value").alias("_n"),
        F.expr("approx_top_k(value, 1, 10000) FILTER (WHERE value IS NOT NULL)").alias("_top"),
    )
    # Without a frequent value the sketch names none; the most frequent then occurs once or little more.
    top = F.coalesce(F.get("_top", F.lit(0))["count"], F.lit(1))
    share = F.when(F.col("_n") > 0, top / F.col("_n"))
    return profiled.select("table_name", "column_name", "row_count", "approx_distinct", share.cast("double").alias("approx_top_share"))


def expand_counts(df: DataFrame, count_col: str, block: int = 1024, index_col: str = "copy_no") -> DataFrame:
    """Repeat each row ``count_col`` times with a copy number 0..n-1.

    Rows are first cut into blocks of at most ``block`` copies, so no single
    row materialises a large array.
    """
    n = F.col(count_col).cast("long")
    blocks = df.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / block).cast("long"))).alias("_blk"))
    size = F.least(F.lit(block).cast("long"), n - F.col("_blk") * block)
    expanded = blocks.select("*", F.explode(F.sequence(F.lit(0).cast("long"), size - 1)).alias("_i"))
    return expanded.select(
        *[c for c in df.columns if c != count_col], (F.col("_blk") * block + F.col("_i")).alias(index_col)
    )


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible Bernoulli sample: each record copy kept independently with probability ``fraction``.

    Copies of a record are numbered after counting them per distinct record,
    and a copy is kept when a hash of (record, copy number, seed) falls below
    ``fraction``.  The result depends only on the input multiset, not on
    partitioning or row order, so reruns and task retries give the same rows.
    """
    counts = records.groupBy("record").agg(F.sum(row_copies(records)).alias("_n"))
    copies = expand_counts(counts, "_n", index_col="_copy")
    unit = (F.pmod(F.xxhash64("record", "_copy", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53)))
    return copies.where(unit < F.lit(fraction)).select("record")


def contact_coverage_at(inputs: PartyInputs, as_of: str = DEFAULT_AS_OF, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Per decoded party type: organisation keys, keys with a current contact name at ``as_of``, and the share.

    Shows where the extract will carry no contact name.  A key counts once per
    party type it is decoded to; the contact is the corrected current contact
    (valid at ``as_of``), and a key whose current contacts all lack a name
    counts as uncovered.
    """
    org = inputs.organization.select(*ORG_KEY, "party_type_code").distinct()
    typed = decode(org, inputs.domain_code, {"party_type_code": "party_type"}, skew=skew)
    keys = typed.select("party_type", *ORG_KEY).distinct()
    contacts = party.current_contacts(inputs.point_of_contact, party.CORRECTED, as_of)
    joined = keys.join(contacts, list(ORG_KEY), "left")
    return joined.groupBy("party_type").agg(
        _long(F.count(F.lit(1))).alias("org_keys"),
        _long(F.count("contact_name")).alias("with_contact"),
        (F.count("contact_name") / F.count(F.lit(1))).alias("contact_share"),
    )
