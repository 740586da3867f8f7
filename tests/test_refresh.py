"""Refreshing a bucketed output gives the same records as a rebuild."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from enrichkit.plans import party, refresh
from enrichkit.plans.schema import MASTER_FIELDS, ORG_KEY

from .conftest import table_dir


def _earlier(inputs: party.PartyInputs) -> party.PartyInputs:
    """An earlier state: some roles and contacts missing, a lookup name and a master status different."""

    def pick(*cols, mod):
        return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(mod)) == 0

    return party.PartyInputs(
        organization=inputs.organization,
        party_role=inputs.party_role.where(~pick("org_id", "contract_id", mod=9)),
        contract_stub=inputs.contract_stub.withColumn(
            "reference_number", F.when(pick("contract_id", mod=23), F.lit("G-old:1")).otherwise(F.col("reference_number"))
        ),
        domain_code=inputs.domain_code,
        point_of_contact=inputs.point_of_contact.where(~pick("org_id", "contact_name", mod=5)),
        group_lookup=inputs.group_lookup.withColumn(
            "group_name", F.when(pick("group_no", "account_no", mod=7), F.lit("Old Name")).otherwise(F.col("group_name"))
        ),
        master_org=inputs.master_org.withColumn(
            "master_status", F.when(pick("org_seq_id", mod=4), F.lit("INACTIVE")).otherwise(F.col("master_status"))
        ),
    )


def _rows(df):
    return Counter(r["record"] for r in df.collect())


def test_refresh_equals_rebuild(spark, scratch_dir):
    current = party.PartyInputs.read_parquet(spark, table_dir("odd"))
    earlier = _earlier(current)
    out = os.path.join(scratch_dir, "records")
    refresh.build(earlier, out, buckets=16)
    touched = refresh.refresh(spark, earlier, current, out, buckets=16)
    assert 0 < len(touched) <= 16
    assert _rows(refresh.read_records(spark, out)) == _rows(party.records(current))


def test_changed_keys_cover_every_changed_party(spark):
    current = party.PartyInputs.read_parquet(spark, table_dir("odd"))
    earlier = _earlier(current)

    def per_key(inputs):
        fields = party.master_fields(inputs, carry=ORG_KEY)
        return fields.groupBy(*ORG_KEY, *MASTER_FIELDS).count()

    differ = per_key(earlier).exceptAll(per_key(current)).unionByName(per_key(current).exceptAll(per_key(earlier)))
    differing = {tuple(r) for r in differ.select(*ORG_KEY).distinct().collect()}
    changed = {tuple(r) for r in refresh.changed_org_keys(earlier, current).collect()}
    assert differing and differing <= changed


def test_only_changed_organisations_are_recomputed(spark, scratch_dir, monkeypatch):
    current = party.PartyInputs.read_parquet(spark, table_dir("sf0.001"))
    key = party.party_records(current).select(*ORG_KEY).first()
    renamed = (F.col("org_class") == key.org_class) & (F.col("org_id") == key.org_id)
    name = F.when(renamed, F.lit("Earlier Name")).otherwise(F.col("org_name"))
    earlier = current.with_tables(organization=current.organization.withColumn("org_name", name))
    out, recomputed, compute = os.path.join(scratch_dir, "records"), [], refresh._records_with_bucket
    refresh.build(earlier, out, buckets=2)

    def counted(inputs, *args):
        recomputed.append(inputs.organization.select(*ORG_KEY).distinct().count())
        return compute(inputs, *args)

    monkeypatch.setattr(refresh, "_records_with_bucket", counted)
    assert len(refresh.refresh(spark, earlier, current, out, buckets=2)) == 1
    assert recomputed == [1]
    assert _rows(refresh.read_records(spark, out)) == _rows(party.records(current))
