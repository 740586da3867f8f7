"""Reports on the book of contracts: what is in force, what ends soon, what cannot be looked up."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.functions.columns import (
    TEXT_NULL,
    as_of_instant,
    parse_date,
    remove_white_space,
    split_prefix,
    trim_spaces,
)
from enrichkit.operators.joins import heavy_keys, salted_join
from enrichkit.operators.lookup import group_representatives
from enrichkit.operators.shape import split_once
from enrichkit.plans import party
from enrichkit.plans.organizations import current_organizations
from enrichkit.plans.party import HotKeys, PartyInputs
from enrichkit.plans.schema import CONTRACT_KEY, DEFAULT_AS_OF, LOOKUP_KEY, ORG_KEY, REPRESENTATIVE_ORDER
from enrichkit.session import DEFAULT_SKEW, SkewSettings


def _trimmed_keys(group_lookup: DataFrame) -> DataFrame:
    return group_lookup.withColumns({c: trim_spaces(c) for c in LOOKUP_KEY})


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def reference_segments(contracts: DataFrame, group_lookup: DataFrame) -> DataFrame:
    """The market segments of each reference number: ``reference_number``, ``market_segment``.

    They are those of the lookup rows with the same group and account, or else that
    of the group's representative row; NULL for a group that the lookup lacks.
    """
    lookup = _trimmed_keys(group_lookup)
    references = contracts.select("reference_number").where("reference_number is not null").distinct()
    exact = lookup.select(*LOOKUP_KEY, F.struct("market_segment").alias("exact")).distinct()
    groups = group_representatives(lookup, "group_no", REPRESENTATIVE_ORDER)
    found = (
        split_once(references, "reference_number", LOOKUP_KEY)
        .join(exact, list(LOOKUP_KEY), "left")
        .join(groups.select("group_no", F.struct("market_segment").alias("of_group")), "group_no", "left")
    )
    return found.select("reference_number", F.coalesce("exact", "of_group")["market_segment"].alias("market_segment"))


def contracts_in_force(
    contracts: DataFrame,
    group_lookup: DataFrame,
    first_month: str = "2019-01",
    last_month: str = "2024-12",
    skew: SkewSettings = DEFAULT_SKEW,
) -> DataFrame:
    """Contracts and groups in force on the first day of each month, per market segment.

    Contracts are never repeated per month: each contract and group is reduced to the
    spans of months that it covers, equal spans are counted, and only these counts are
    laid out by month.
    """
    low, high = (int(m[:4]) * 12 + int(m[5:7]) - 1 for m in (first_month, last_month))
    start, end = parse_date("start_date"), parse_date("end_date")
    is_open = F.col("end_date").isNull() | (F.col("end_date") == TEXT_NULL)
    spans = (
        contracts.where(start.isNotNull() & (is_open | end.isNotNull()))
        .select(
            *CONTRACT_KEY,
            "reference_number",
            F.greatest(F.lit(low), _month_number(start) + (F.dayofmonth(start) > 1).cast("int")).alias("first"),
            F.when(is_open, high).otherwise(F.least(F.lit(high), _month_number(end))).alias("last"),
        )
        .where("first <= last")
    )
    key = ["reference_number"]
    segments = reference_segments(contracts, group_lookup)
    placed = salted_join(spans, segments, key, "left", heavy_keys(contracts, key, skew), skew, CONTRACT_KEY)

    contract = F.struct(F.lit(True).alias("is_contract"), *(F.col(c).alias(k) for c, k in zip(CONTRACT_KEY, "ab")))
    group = F.struct(F.lit(False).alias("is_contract"), split_prefix("reference_number").alias("a"), F.lit("").alias("b"))
    counted = placed.select("market_segment", "first", "last", F.explode(F.array(contract, group)).alias("item"))
    counted = counted.where("item.is_contract or item.a is not null").distinct()

    # Of each span only the months count that no earlier span of the same item covers.
    earlier = Window.partitionBy("market_segment", "item").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = counted.withColumn("covered", F.max("last").over(earlier)).select(
        "market_segment", "item.is_contract", F.greatest("first", F.col("covered") + 1).alias("first"), "last"
    )
    totals = fresh.where("first <= last").groupBy("market_segment", "first", "last").agg(
        F.count_if("is_contract").alias("contracts"), F.count_if(~F.col("is_contract")).alias("groups")
    )
    by_month = totals.select("market_segment", "contracts", "groups", F.explode(F.sequence("first", "last")).alias("n"))
    month = F.make_date(F.floor(F.col("n") / 12).cast("int"), F.col("n") % 12 + 1, F.lit(1))
    return by_month.groupBy(month.alias("month"), "market_segment").agg(
        F.sum("contracts").alias("contracts"), F.sum("groups").alias("groups")
    )


def renewals_due(
    inputs: PartyInputs,
    as_of: str | datetime = DEFAULT_AS_OF,
    days: int = 90,
    hot: HotKeys | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
) -> DataFrame:
    """Contracts that end within ``days`` of ``as_of``, with their parties, contacts and account managers.

    One row per contract version and party role; a contract without parties stays once.
    ``as_of`` may be ``"now"``, which is read once for the whole report.
    """
    as_of = as_of_instant(as_of)
    hot = HotKeys.detect(inputs, skew) if hot is None else hot
    last = as_of.date() + timedelta(days=days)
    due = (
        inputs.contract_stub.select(*CONTRACT_KEY, parse_date("end_date").alias("end_date"), "status_code", "reference_number")
        .where(F.col("end_date").between(F.lit(as_of.date()), F.lit(last)))
        .distinct()
    )
    roles = inputs.party_role.select(*CONTRACT_KEY, *ORG_KEY, "role_code")
    parties = due.join(roles, list(CONTRACT_KEY), "left").distinct()

    contacts = party.current_contacts(inputs.point_of_contact, party.CORRECTED, as_of)
    names = current_organizations(inputs.organization).select(*ORG_KEY, "org_name").join(contacts, list(ORG_KEY), "full")
    named = salted_join(parties, names, ORG_KEY, "left", hot.org, skew, CONTRACT_KEY)

    managers = (
        _trimmed_keys(inputs.group_lookup).where("account_manager is not null")
        .groupBy(*LOOKUP_KEY).agg(F.array_sort(F.collect_set("account_manager")).alias("account_managers"))
    )
    keyed = split_once(named, "reference_number", LOOKUP_KEY)
    managed = salted_join(keyed, managers, LOOKUP_KEY, "left", hot.pair, skew, CONTRACT_KEY)
    return managed.select(
        *CONTRACT_KEY, "end_date", "status_code", "reference_number", *ORG_KEY, "role_code", "org_name", "contact_name",
        F.coalesce("account_managers", F.array().cast("array<string>")).alias("account_managers"),
    )


def reference_repairs(contracts: DataFrame, group_lookup: DataFrame) -> DataFrame:
    """Reference numbers that the lookup misses only for white space or extra parts, with the keys that hit.

    The corrected group and account have no white space, and the account ends before
    its first ``:``.  ``contract_rows`` counts the contracts that a correction recovers.
    """
    references = (
        contracts.where("reference_number is not null")
        .groupBy("reference_number").agg(F.count("*").alias("contract_rows"))
    )
    known = _trimmed_keys(group_lookup).select(*LOOKUP_KEY)
    missing = split_once(references, "reference_number", LOOKUP_KEY).join(known, list(LOOKUP_KEY), "left_anti")
    corrected = missing.withColumns(
        {"group_no": remove_white_space("group_no"), "account_no": split_prefix(remove_white_space("account_no"))}
    )
    bare = group_lookup.select(*(remove_white_space(c).alias(c) for c in LOOKUP_KEY))
    return corrected.join(bare, list(LOOKUP_KEY), "left_semi").select("reference_number", *LOOKUP_KEY, "contract_rows")
