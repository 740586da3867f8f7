"""Plan properties: filters reach the scans, scans read only needed columns."""

from __future__ import annotations

from enrichkit.plans import party, refresh, reports

from .conftest import table_dir


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def _scans(plan: str) -> list[str]:
    """The text of each parquet scan node in a formatted plan."""
    return [block for block in plan.split("\n\n") if "Scan parquet" in block]


def test_filters_are_pushed_into_the_scans(spark):
    inputs = party.PartyInputs.read_parquet(spark, table_dir("sf0.001"))
    plan = _formatted(party.party_records(inputs))
    scans = _scans(plan)
    contract_scans = [s for s in scans if "contract_stub" in s and "reference_number" in s]
    assert contract_scans and all("IsNotNull(reference_number)" in s for s in contract_scans)
    contact_scans = [s for s in scans if "point_of_contact" in s]
    assert contact_scans and all("GreaterThan(org_class,0)" in s for s in contact_scans)


def test_scans_read_only_needed_columns(spark):
    inputs = party.PartyInputs.read_parquet(spark, table_dir("sf0.001"))
    scans = _scans(_formatted(party.master_fields(inputs)))
    org_scans = [s for s in scans if "organization.parquet" in s]
    assert org_scans
    for scan in org_scans:
        assert "start_date" not in scan and "last_updated" not in scan
    master_scans = [s for s in scans if "master_org.parquet" in s]
    assert master_scans and all("sales_rep" not in s for s in master_scans)


def test_contact_history_shuffles_ranges_not_months(spark):
    contacts = party.PartyInputs.read_parquet(spark, table_dir("sf0.001")).point_of_contact
    tree = _formatted(reports.contact_name_history(contacts)).split("\n\n")[0]
    assert tree.index("Generate") < tree.index("Exchange")


def test_wide_records_are_shuffled_once_for_the_lookup(spark):
    inputs = party.PartyInputs.read_parquet(spark, table_dir("sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _formatted(party.master_fields(inputs, hot=party.HotKeys.none(), counted=True))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffles = [block for block in plan.split("\n\n") if ") Exchange\n" in block]
    assert len([s for s in shuffles if "tax_id" in s and "start_date" in s]) == 0


def test_organisations_are_joined_after_the_last_shuffle(spark):
    """An organisation key with many rows multiplies the records, which must not be shuffled then."""
    inputs = party.PartyInputs.read_parquet(spark, table_dir("sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        head, *nodes = _formatted(party.master_fields(inputs, hot=party.HotKeys.none())).split("\n\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    tree = head.splitlines()
    last = next(i for i, line in enumerate(tree) if "SortMergeJoin" in line)
    assert not [line for line in tree[:last] if " Exchange" in line]
    number = tree[last][tree[last].rindex("("):].strip()
    assert "org_id" in next(block for block in nodes if block.lstrip().startswith(f"{number} SortMergeJoin"))


def test_nothing_is_joined_after_the_stored_fields(spark):
    inputs = party.PartyInputs.read_parquet(spark, table_dir("sf0.001"))
    stored = party.master_fields(inputs, hot=party.HotKeys.none(), store=lambda df: spark.createDataFrame([], df.schema))
    plan = _formatted(stored)
    assert "Join" not in plan and "Exchange" not in plan


def test_changed_records_are_counted_after_their_shuffle(spark):
    inputs = party.PartyInputs.read_parquet(spark, table_dir("sf0.001"))
    tree = _formatted(refresh.record_changes(inputs, inputs)).split("\n\n")[0].splitlines()
    shuffle = next(i for i, line in enumerate(tree) if " Exchange" in line)
    assert "Aggregate" in tree[shuffle - 1] and "Aggregate" not in tree[shuffle + 1]
