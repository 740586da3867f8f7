"""Organisations over time, as one company, and as partners on shared contracts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from enrichkit.functions.columns import TEXT_NULL, parse_timestamp, remove_white_space
from enrichkit.operators.components import connected_components
from enrichkit.operators.joins import heavy_keys, salted_join
from enrichkit.plans.schema import CONTRACT_KEY, ORG_KEY
from enrichkit.session import DEFAULT_SKEW, SkewSettings, stored

# What a version of an organisation records, in the order that settles ties.
VERSIONED = ("org_name", "tax_id", "start_date", "party_type_code")


def current_organizations(organization: DataFrame) -> DataFrame:
    """The latest version of each organisation key; rows without a readable time are the oldest."""
    latest = F.max(F.struct(parse_timestamp("last_updated").alias("time"), *VERSIONED)).alias("latest")
    return organization.groupBy(*ORG_KEY).agg(latest).select(*ORG_KEY, *(f"latest.{c}" for c in VERSIONED))


def organization_history(organization: DataFrame) -> DataFrame:
    """Versions of each organisation key with the period in which each was the known one.

    Rows of one key and time count as one version, the greatest; successive equal
    versions are merged.  A version without a readable time comes first and is known
    from the start (NULL).  Repeated rows vanish before the shuffle by key.
    """
    time = parse_timestamp("last_updated")
    utc = F.convert_timezone(F.lit("UTC"), F.current_timezone(), time).cast("timestamp")
    versions = organization.groupBy(*ORG_KEY, utc.alias("known_from")).agg(F.max(F.struct(*VERSIONED)).alias("version"))
    by_time = Window.partitionBy(*ORG_KEY).orderBy(F.col("known_from").asc_nulls_first())
    changed = versions.withColumn("before", F.lag("version").over(by_time)).where("not (version <=> before)")
    periods = changed.withColumn("known_to", F.lead("known_from").over(by_time))
    return periods.select(
        *ORG_KEY, *(f"version.{c}" for c in VERSIONED), "known_from", "known_to", F.col("known_to").isNull().alias("is_current")
    )


@F.pandas_udf(StringType())
def _decomposed(text: pd.Series) -> pd.Series:
    """Canonical decomposition (NFD), for which Spark has no function."""
    return text.str.normalize("NFD")


def _present(text: Column) -> Column:
    return F.when((text != "") & (F.upper(text) != TEXT_NULL), text)


def master_party_ids(organization: DataFrame, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """One master party for all organisation keys that are the same company.

    Keys are the same company when they share a tax id or, if neither has one, a name
    (letters and digits only, without accents or case), also through other keys.  The
    master is the company's least key.  Each key is linked to the least key with the
    same tax id or name, so a value shared by many keys costs one link a key.
    """
    party = F.struct(*ORG_KEY).alias("party")
    tax_id = _present(F.regexp_replace(remove_white_space("tax_id"), "-", ""))
    by_tax_id = organization.select(party, F.concat(F.lit("tax id "), tax_id).alias("value")).where("value is not null").distinct()
    names = organization.select(party, F.upper("org_name").alias("name")).where("name is not null").distinct()
    name = _present(F.regexp_replace(_decomposed("name"), r"[^\p{L}\p{Nd}]", ""))
    by_name = (
        names.join(by_tax_id, "party", "left_anti")
        .select("party", F.concat(F.lit("name "), name).alias("value")).where("value is not null").distinct()
    )
    shared = stored(by_tax_id.unionByName(by_name), "shared-values")
    least = shared.groupBy("value").agg(F.min("party").alias("a"))
    links = salted_join(shared, least, ["value"], "inner", heavy_keys(shared, ["value"], skew), skew, ["party"])
    roots = connected_components(links.select("a", F.col("party").alias("b"))).withColumnRenamed("id", "party")

    parties = organization.select(party).distinct().join(roots, "party", "left")
    parties = stored(parties.select("party", F.coalesce("root", "party").alias("master")), "masters")
    sizes = parties.groupBy("master").agg(F.count("*").alias("party_count"))
    sized = salted_join(parties, sizes, ["master"], "inner", heavy_keys(parties, ["master"], skew), skew, ["party"])
    return sized.select(
        "party.*", F.col("master.org_class").alias("master_class"), F.col("master.org_id").alias("master_id"), "party_count"
    )


def party_relationships(party_role: DataFrame) -> DataFrame:
    """Pairs of organisations, with their roles, and the number of contracts they share.

    Each pair is found and counted once and then listed from both sides.
    """
    members = (
        party_role.dropna(subset=list(CONTRACT_KEY))
        .select(*CONTRACT_KEY, F.struct(*ORG_KEY).alias("party"), "role_code").distinct()
    )
    others = members.select(*CONTRACT_KEY, F.col("party").alias("other"), F.col("role_code").alias("other_role"))
    pairs = members.join(others, list(CONTRACT_KEY)).where("party < other")
    counted = pairs.groupBy("party", "role_code", "other", "other_role").agg(F.count("*").alias("contracts"))

    def side(one: str, one_role: str, two: str, two_role: str) -> Column:
        return F.struct(
            F.col(f"{one}.org_class").alias("org_class"), F.col(f"{one}.org_id").alias("org_id"),
            F.col(one_role).alias("role_code"),
            F.col(f"{two}.org_class").alias("other_class"), F.col(f"{two}.org_id").alias("other_id"),
            F.col(two_role).alias("other_role"),
        )

    sides = F.array(side("party", "role_code", "other", "other_role"), side("other", "other_role", "party", "role_code"))
    return counted.select(F.explode(sides).alias("side"), "contracts").select("side.*", "contracts")
