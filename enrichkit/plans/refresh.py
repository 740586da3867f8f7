"""Refreshing written master party records in place when extracts change.

Every master record derives from exactly one organisation key, so the
output can be partitioned by a hash bucket of that key.  When new versions
of the extracts arrive, the organisation keys whose records may change are
found from the rows that differ between the old and new extracts:

* organisation, role and contact rows carry the key directly;
* a changed contract affects the keys of the roles that reference it;
* a changed lookup row, or a changed master organisation (through the lookup
  rows naming it), affects the group, hence the contracts that reference
  the group, hence the keys of their roles;
* a changed code table affects every key.

Only the records of such keys are recomputed (organisations, roles and
contacts are filtered to those keys before any join).  The buckets that hold
such keys take their other records over from the output as it is, and are written with a
dynamic partition overwrite, which replaces those bucket folders and leaves
the others untouched.  A refreshed bucket left without records is written
with a single NULL placeholder row so that the overwrite still replaces it;
readers skip NULL records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.columns import split_prefix, to_delimited, trim_spaces
from enrichkit.operators.joins import row_count_at_most
from enrichkit.operators.lookup import COPIES
from enrichkit.plans import party
from enrichkit.plans.party import PartyInputs
from enrichkit.plans.schema import CONTRACT_KEY, DEFAULT_AS_OF, MASTER_FIELDS, ORG_KEY
from enrichkit.session import DEFAULT_SKEW, SkewSettings, discard, stored

BUCKET = "org_bucket"


def org_bucket(buckets: int) -> Column:
    """The output bucket of an organisation key."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in ORG_KEY]), F.lit(buckets)).cast("int")


def _records_with_bucket(
    inputs: PartyInputs, profile: str, as_of: str, buckets: int, skew: SkewSettings
) -> DataFrame:
    fields = party.master_fields(inputs, profile, as_of, skew=skew, carry=ORG_KEY)
    keep = profile == party.CORRECTED
    return fields.select(*ORG_KEY, to_delimited(MASTER_FIELDS, "|", keep).alias("record"), org_bucket(buckets).alias(BUCKET))


def _by_bucket(records: DataFrame, files: int = 8) -> DataFrame:
    """Bring each bucket's records together in at most ``files`` tasks, which bounds its number of files."""
    return records.repartition(F.col(BUCKET), F.pmod(F.xxhash64("record"), F.lit(files)))


def build(
    inputs: PartyInputs,
    output_path: str,
    profile: str = party.AS_WRITTEN,
    as_of: str = DEFAULT_AS_OF,
    buckets: int = 256,
    skew: SkewSettings = DEFAULT_SKEW,
) -> None:
    """Write all master records partitioned by organisation bucket (replacing the dataset)."""
    out = _by_bucket(_records_with_bucket(inputs, profile, as_of, buckets, skew))
    # Static: a rebuild also removes buckets that no longer hold any record.
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BUCKET).parquet(output_path)


def read_records(spark: SparkSession, output_path: str) -> DataFrame:
    """The records of a bucketed output, without placeholders."""
    return spark.read.parquet(output_path).where(F.col("record").isNotNull()).select("record")


def _changed(old: DataFrame, new: DataFrame, *keys: str) -> DataFrame:
    """Keys of the rows that two versions hold in different numbers.

    Rows are compared by 128 bits of their SHA-256 digest, so only keys and digests are shuffled.
    """
    row = F.to_json(F.array(*[F.col(c) for c in new.columns]))
    digest = F.substring(F.unhex(F.sha2(row, 256)), 1, 16).alias("_digest")
    signed = old.select(*keys, digest, F.lit(-1).alias("_n")).unionByName(new.select(*keys, digest, F.lit(1).alias("_n")))
    return signed.groupBy(*keys, "_digest").agg(F.sum("_n").alias("_n")).where("_n <> 0").select(*keys)


def record_changes(
    old: PartyInputs,
    new: PartyInputs,
    profile: str = party.AS_WRITTEN,
    as_of: str = DEFAULT_AS_OF,
    skew: SkewSettings = DEFAULT_SKEW,
) -> DataFrame:
    """Records that two versions of the extracts hold in different numbers, with both numbers.

    Removing ``copies_before`` and adding ``copies_now`` copies of each listed record
    turns the old output into the new one.
    """
    none = F.lit(0).cast("bigint")
    before = party.records(old, profile, as_of, skew=skew, counted=True).select("record", F.col(COPIES).alias("before"), none.alias("now"))
    now = party.records(new, profile, as_of, skew=skew, counted=True).select("record", none.alias("before"), F.col(COPIES).alias("now"))
    # Few records repeat within a task, so counting them before the shuffle would only fill its memory.
    copies = before.unionByName(now).repartition("record").groupBy("record").agg(
        F.sum("before").alias("copies_before"), F.sum("now").alias("copies_now")
    )
    return copies.where("copies_before <> copies_now")


def changed_org_keys(old: PartyInputs, new: PartyInputs) -> DataFrame | None:
    """Organisation keys whose records may differ between the two versions; None means all."""
    if not row_count_at_most(_changed(old.domain_code, new.domain_code, "code"), 0):
        return None
    roles = old.party_role.select(*ORG_KEY, *CONTRACT_KEY).unionByName(new.party_role.select(*ORG_KEY, *CONTRACT_KEY))
    direct = (
        _changed(old.organization, new.organization, *ORG_KEY)
        .unionByName(_changed(old.party_role, new.party_role, *ORG_KEY))
        .unionByName(_changed(old.point_of_contact, new.point_of_contact, *ORG_KEY))
    )
    changed_contracts = _changed(old.contract_stub, new.contract_stub, *CONTRACT_KEY)
    lookups = old.group_lookup.unionByName(new.group_lookup)
    changed_masters = _changed(old.master_org, new.master_org, "master_name").select(trim_spaces("master_name").alias("_name"))
    groups = (
        _changed(old.group_lookup, new.group_lookup, "group_no").select(trim_spaces("group_no").alias("group_no"))
        .unionByName(
            lookups.join(changed_masters.distinct(), trim_spaces(lookups["org_code"]) == F.col("_name"), "left_semi")
            .select(trim_spaces("group_no").alias("group_no"))
        )
        .where(F.col("group_no").isNotNull())
        .distinct()
    )
    contracts = old.contract_stub.unionByName(new.contract_stub).select(
        *CONTRACT_KEY, split_prefix("reference_number").alias("group_no")
    )
    group_contracts = contracts.join(groups, "group_no", "left_semi").select(*CONTRACT_KEY)
    affected_contracts = changed_contracts.unionByName(group_contracts).distinct()
    via_contracts = roles.join(affected_contracts, list(CONTRACT_KEY), "left_semi").select(*ORG_KEY)
    return direct.unionByName(via_contracts).distinct()


def refresh(
    spark: SparkSession,
    old: PartyInputs,
    new: PartyInputs,
    output_path: str,
    profile: str = party.AS_WRITTEN,
    as_of: str = DEFAULT_AS_OF,
    buckets: int = 256,
    skew: SkewSettings = DEFAULT_SKEW,
) -> list[int]:
    """Rewrite the buckets whose records may change from ``old`` to ``new``; returns them.

    The bucket list (at most ``buckets`` numbers) is the only data brought to
    the driver.  The output must have been written by :func:`build` with the
    same ``buckets`` and ``profile``.
    """
    keys = changed_org_keys(old, new)
    if keys is None:
        build(new, output_path, profile, as_of, buckets, skew)
        return list(range(buckets))
    keys = stored(keys, "changed-keys")
    affected = sorted(r[0] for r in keys.select(org_bucket(buckets).alias("b")).distinct().collect())
    if not affected:
        discard(keys)
        return []

    def changed(table: DataFrame) -> DataFrame:
        return table.join(keys, list(ORG_KEY), "left_semi")

    scoped = new.with_tables(
        organization=changed(new.organization),
        party_role=changed(new.party_role),
        point_of_contact=changed(new.point_of_contact),
    )
    records = _records_with_bucket(scoped, profile, as_of, buckets, skew)
    written = spark.read.parquet(output_path).where(F.col(BUCKET).isin(affected) & F.col("record").isNotNull())
    kept = written.join(keys, list(ORG_KEY), "left_anti").select(*records.columns)
    placeholders = spark.createDataFrame([(None, b) for b in affected], f"record string, {BUCKET} int")
    (
        kept.unionByName(_by_bucket(records)).unionByName(placeholders, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(output_path)
    )
    discard(keys)
    return affected
