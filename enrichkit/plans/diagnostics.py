"""Diagnostics of the master party job: where rows match, multiply or vanish.

These reports reconcile the extract with its inputs.  Wherever possible they
work on aggregates instead of the full fan-out: a group's fallback output is
``rejects x lookup rows``, so it is computed from two per-group counts, never
by materialising the repeated rows.  Reports over the master fields take them plain
or counted (with ``copies``, see :func:`enrichkit.plans.party.master_fields`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.columns import split_prefix
from enrichkit.operators import lookup as lk
from enrichkit.operators.joins import decode, salted_join, without_partner
from enrichkit.plans import party
from enrichkit.plans.party import HotKeys, PartyInputs
from enrichkit.plans.schema import CONTRACT_KEY, DEFAULT_AS_OF, MASTER_FIELDS, ORG_KEY
from enrichkit.session import DEFAULT_SKEW, SkewSettings

def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _long(c: Column) -> Column:
    return c.cast("bigint")


def _pair_stats(prepared: DataFrame) -> DataFrame:
    """Per trimmed (group, account): lookup rows and rows with a group name."""
    return prepared.groupBy("group_no", "account_no").agg(
        _long(F.count(F.lit(1))).alias("lookup_rows"), _long(F.count("group_name")).alias("named_rows")
    )


def _group_stats(prepared: DataFrame) -> DataFrame:
    """Per trimmed group: prepared lookup rows."""
    return prepared.where(F.col("group_no").isNotNull()).groupBy("group_no").agg(
        _long(F.count(F.lit(1))).alias("group_rows")
    )


def reject_reasons(
    inputs: PartyInputs, hot: HotKeys | None = None, skew: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """Per party record: the outcome of its exact lookup and the lookup rows it met.

    ``matched`` (a named lookup row), ``hit_without_name`` (only unnamed rows),
    ``account_unknown`` (the group is known, the account is not) or
    ``group_unknown``.  The record side is joined to one row per (group,
    account) and one row per group, so the joins are many-to-one.
    """
    hot = party._hot(inputs, hot, skew)
    prepared = party.prepared_lookup(inputs)
    records = party.party_records(inputs, hot=hot, skew=skew).select("party_key", "group_no", "account_no")
    with_pairs = salted_join(records, _pair_stats(prepared), ["group_no", "account_no"], "left", hot.pair, skew)
    with_groups = salted_join(with_pairs, _group_stats(prepared), ["group_no"], "left", hot.group, skew)
    lookup_rows = F.coalesce("lookup_rows", _zero())
    group_rows = F.coalesce("group_rows", _zero())
    outcome = (
        F.when(F.coalesce("named_rows", _zero()) > 0, "matched")
        .when(lookup_rows > 0, "hit_without_name")
        .when(group_rows > 0, "account_unknown")
        .otherwise("group_unknown")
    )
    return with_groups.select(
        "party_key", "group_no", "account_no", outcome.alias("outcome"), lookup_rows.alias("lookup_rows"),
        group_rows.alias("group_rows"),
    )


def dropped_rejects(
    inputs: PartyInputs, hot: HotKeys | None = None, skew: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """Rejected records whose group the lookup does not know (the fallback drops them)."""
    hot = party._hot(inputs, hot, skew)
    prepared = party.prepared_lookup(inputs)
    rejected = lk.rejects(party.lookup_exact(inputs, hot=hot, skew=skew, prepared=prepared), "group_name")
    return without_partner(rejected, prepared, ["group_no"], hot.group, skew).select(*MASTER_FIELDS)


def _group_outcomes(inputs: PartyInputs, prepared: DataFrame, profile: str, as_of: str, hot, skew) -> DataFrame:
    """Per record group: records, matched and rejected lookup rows (from per-pair counts).

    A record with ``L`` lookup rows on its (group, account), ``N`` of them
    named, yields ``N`` matched rows and ``L - N`` rejected rows, or one
    rejected row when ``L`` is 0.  Records are first counted per (group,
    account), so the hot group is a handful of rows before any join.
    """
    records = party.party_records(inputs, profile, as_of, hot, skew)
    per_pair = records.groupBy("group_no", "account_no").agg(_long(F.count(F.lit(1))).alias("records"))
    stats = per_pair.join(_pair_stats(prepared), ["group_no", "account_no"], "left")
    lookup_rows = F.coalesce("lookup_rows", _zero())
    named = F.coalesce("named_rows", _zero())
    matched = F.col("records") * named
    rejected = F.col("records") * F.when(lookup_rows > 0, lookup_rows - named).otherwise(F.lit(1))
    return stats.groupBy("group_no").agg(
        _long(F.sum("records")).alias("records"),
        _long(F.sum(matched)).alias("matched"),
        _long(F.sum(rejected)).alias("rejected"),
    )


def lookup_coverage_by_group(
    inputs: PartyInputs, hot: HotKeys | None = None, skew: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """Per record group: records, matched, rejected, dropped, fallback rows and output rows."""
    hot = party._hot(inputs, hot, skew)
    prepared = party.prepared_lookup(inputs)
    outcomes = _group_outcomes(inputs, prepared, party.AS_WRITTEN, DEFAULT_AS_OF, hot, skew)
    joined = outcomes.where(F.col("group_no").isNotNull()).join(_group_stats(prepared), "group_no", "left")
    known = F.col("group_rows").isNotNull()
    fallback_rows = F.when(known, F.col("rejected") * F.col("group_rows")).otherwise(_zero())
    return joined.select(
        "group_no",
        "records",
        "matched",
        "rejected",
        F.when(known, _zero()).otherwise(F.col("rejected")).alias("dropped"),
        fallback_rows.alias("fallback_rows"),
        (F.col("matched") + fallback_rows).alias("output_rows"),
    )


def fallback_fanout(inputs: PartyInputs, hot: HotKeys | None = None, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Known groups with rejects, with the rows their fallback repeats."""
    hot = party._hot(inputs, hot, skew)
    prepared = party.prepared_lookup(inputs)
    outcomes = _group_outcomes(inputs, prepared, party.AS_WRITTEN, DEFAULT_AS_OF, hot, skew)
    joined = outcomes.where(F.col("rejected") > 0).join(_group_stats(prepared), "group_no", "inner")
    fallback_rows = F.col("rejected") * F.col("group_rows")
    return joined.select(
        "group_no",
        F.col("group_rows").alias("lookup_rows"),
        F.col("rejected").alias("rejects"),
        fallback_rows.alias("fallback_rows"),
        (fallback_rows - F.col("rejected")).alias("extra_rows"),
    )


def party_contract_count(inputs: PartyInputs, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """The number of rows of :func:`enrichkit.plans.party.party_contracts`, as ``row_count``.

    Each of its left joins multiplies a row by its partners, or keeps it once.  So contracts,
    roles and organisations are first summed per key, and only these sums are joined.
    """

    def rows_per_key(table: DataFrame, keys: tuple[str, ...], code: str, rows: Column) -> DataFrame:
        """Per key, the rows that its rows become once ``code`` is decoded."""
        coded = decode(table.groupBy(*keys, code).agg(F.sum(rows).alias("_rows")), inputs.domain_code, {code: "_label"}, skew=skew)
        return coded.groupBy(*keys).agg(F.sum("_rows").alias(f"_{code}_rows"))

    def partners(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(1).cast("bigint"))

    one = F.lit(1).cast("bigint")
    contracts = rows_per_key(inputs.contract_stub, CONTRACT_KEY, "status_code", one)
    role_counts = inputs.party_role.groupBy(*ORG_KEY, "role_code", *CONTRACT_KEY).agg(F.count(F.lit(1)).alias("_n"))
    role_contracts = role_counts.join(contracts, list(CONTRACT_KEY), "left")
    roles = rows_per_key(role_contracts, ORG_KEY, "role_code", F.col("_n") * partners("_status_code_rows"))
    orgs = rows_per_key(inputs.organization, ORG_KEY, "party_type_code", one)
    per_org = orgs.join(roles, list(ORG_KEY), "left")
    return per_org.agg(F.coalesce(F.sum(F.col("_party_type_code_rows") * partners("_role_code_rows")), _zero()).alias("row_count"))


def extract_reconciliation(
    inputs: PartyInputs, hot: HotKeys | None = None, skew: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """Row counts at every stage of the job, from inputs to written records.

    All counts are one query: identical sub-plans share their shuffles, and the
    counts of party contracts and of the fallback come from aggregates per key.
    """
    hot = party._hot(inputs, hot, skew)
    prepared = party.prepared_lookup(inputs)

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(_long(F.count(F.lit(1))).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")

    outcomes = _group_outcomes(inputs, prepared, party.AS_WRITTEN, DEFAULT_AS_OF, hot, skew)
    per_group = outcomes.join(_group_stats(prepared), "group_no", "left")
    known = F.col("group_rows").isNotNull()
    totals = per_group.agg(
        _long(F.sum("records")).alias("party_records"),
        _long(F.sum(F.col("matched") + F.col("rejected"))).alias("lookup_exact"),
        _long(F.sum("matched")).alias("lookup_matched"),
        _long(F.sum("rejected")).alias("lookup_rejects"),
        _long(F.sum(F.when(known, _zero()).otherwise(F.col("rejected")))).alias("dropped_rejects"),
        _long(F.sum(F.when(known, F.col("rejected") * F.col("group_rows")).otherwise(_zero()))).alias("lookup_fallback"),
    )
    totals = totals.select(
        *[F.coalesce(c, _zero()).alias(c) for c in totals.columns],
    ).withColumn("party_extract", F.col("lookup_matched") + F.col("lookup_fallback"))
    stacked = totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("stage"), F.col(c).alias("row_count")) for c in totals.columns])
        ).alias("s")
    ).select("s.stage", "s.row_count")
    parts = [
        count("organization", inputs.organization),
        count("party_role", inputs.party_role),
        count("contract_stub", inputs.contract_stub),
        count("domain_code", inputs.domain_code),
        count("point_of_contact", inputs.point_of_contact),
        count("group_lookup", inputs.group_lookup),
        count("master_org", inputs.master_org),
        party_contract_count(inputs, skew).select(F.lit("party_contracts").alias("stage"), "row_count"),
        count("current_contacts", party.current_contacts(inputs.point_of_contact)),
        count("prepared_lookup", prepared),
        stacked,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def organizations_dropped(
    inputs: PartyInputs, hot: HotKeys | None = None, skew: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """Organisation keys with no surviving record, and the first stage that loses them.

    A record survives unless its group is unknown to the lookup (a known
    group is either matched or kept by the fallback), so each organisation is
    classified from per-key flags: has a role, has a contract, has a
    reference number, has a reference in a known group.  Every flag table is
    one row per key, built from distinct keys before any join.
    """
    hot = party._hot(inputs, hot, skew)
    orgs = inputs.organization.select(*ORG_KEY).distinct()
    roles = inputs.party_role.select(*ORG_KEY, *CONTRACT_KEY)
    contracts = inputs.contract_stub.select(*CONTRACT_KEY, split_prefix("reference_number").alias("group_no"))
    role_keys = roles.select(*ORG_KEY).distinct().withColumn("_role", F.lit(True))
    role_contracts = roles.join(contracts, list(CONTRACT_KEY), "inner").select(*ORG_KEY, "group_no").distinct()
    contract_keys = role_contracts.select(*ORG_KEY).distinct().withColumn("_contract", F.lit(True))
    ref_pairs = role_contracts.where(F.col("group_no").isNotNull())
    ref_keys = ref_pairs.select(*ORG_KEY).distinct().withColumn("_reference", F.lit(True))
    known = party.prepared_lookup(inputs).select("group_no").where(F.col("group_no").isNotNull()).distinct()
    surviving = salted_join(ref_pairs, known, ["group_no"], "left_semi", hot.group, skew)
    survive_keys = surviving.select(*ORG_KEY).distinct().withColumn("_survives", F.lit(True))
    flags = (
        orgs.join(role_keys, list(ORG_KEY), "left")
        .join(contract_keys, list(ORG_KEY), "left")
        .join(ref_keys, list(ORG_KEY), "left")
        .join(survive_keys, list(ORG_KEY), "left")
    )
    reason = (
        F.when(F.col("_role").isNull(), "no_role")
        .when(F.col("_contract").isNull(), "no_contract")
        .when(F.col("_reference").isNull(), "no_reference")
        .otherwise("group_unknown")
    )
    return flags.where(F.col("_survives").isNull()).select(*ORG_KEY, reason.alias("reason"))


def records_per_party(fields: DataFrame) -> DataFrame:
    """Per party key: records, distinct records, and records from the fallback (no group name)."""
    copies = fields.groupBy(*MASTER_FIELDS).agg(F.sum(lk.row_copies(fields)).alias("_n"))
    return copies.groupBy("party_key").agg(
        _long(F.sum("_n")).alias("record_count"),
        _long(F.count(F.lit(1))).alias("distinct_records"),
        _long(F.sum(F.when(F.col("group_name").isNull(), F.col("_n")).otherwise(0))).alias("fallback_records"),
    )


def profile_difference(written: DataFrame, corrected: DataFrame) -> DataFrame:
    """Multiset difference of two 18-field extracts, counted per distinct row.

    Both sides are tagged and aggregated together, so no join on 18 nullable
    columns is needed.
    """
    tagged = written.select(*MASTER_FIELDS, lk.row_copies(written).alias("_a"), _zero().alias("_b")).unionByName(
        corrected.select(*MASTER_FIELDS, _zero().alias("_a"), lk.row_copies(corrected).alias("_b"))
    )
    counts = tagged.groupBy(*MASTER_FIELDS).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    only_written = F.greatest(F.col("_a") - F.col("_b"), F.lit(0)).cast("bigint")
    only_corrected = F.greatest(F.col("_b") - F.col("_a"), F.lit(0)).cast("bigint")
    return counts.select(
        *MASTER_FIELDS, only_written.alias("only_written"), only_corrected.alias("only_corrected")
    ).where((F.col("only_written") > 0) | (F.col("only_corrected") > 0))


def delimiter_collisions(fields: DataFrame, sep: str = "|") -> DataFrame:
    """(field, value) pairs whose value holds the record delimiter, with row counts."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in MASTER_FIELDS]))
    return (
        fields.select(cells.alias("c"), lk.row_copies(fields).alias("_n"))
        .select("c.field", "c.value", "_n")
        .where(F.col("value").contains(sep))
        .groupBy("field", "value")
        .agg(F.sum("_n").alias("row_count"))
    )


def approx_parties_per_group(fields: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per group number: exact record count and an estimate of distinct parties.

    Uses an HLL sketch, which counts exactly while the sketch is small (a few
    hundred distinct values) and within about 0.4% relative error at
    ``lg_config_k=16`` beyond that.
    """
    return fields.groupBy("group_no").agg(
        F.sum(lk.row_copies(fields)).alias("record_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("party_key", lg_config_k)), _zero())
        .cast("double")
        .alias("approx_parties"),
    )
