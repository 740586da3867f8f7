"""Skew handling keeps results exact, and plans stay free of Python UDFs and cross products."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from enrichkit.operators import lookup as lk
from enrichkit.operators.joins import WIDTH, attach, heavy_keys, salted_join
from enrichkit.plans import party
from enrichkit.session import SkewSettings

from .conftest import table_dir

SMALL = SkewSettings(min_rows=3, max_keys=5, buckets=4, broadcast_rows=2, sample_fraction=1.0)

keys = st.sampled_from(["a", "b", "c", None])
rows_big = st.lists(st.tuples(keys, st.integers(0, 3)), max_size=40)
rows_small = st.lists(st.tuples(keys, st.sampled_from(["x", "y", None])), max_size=8)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=15, deadline=None)
@given(big=rows_big, small=rows_small)
def test_salted_join_equals_plain_join(spark, big, small):
    b = spark.createDataFrame(big, "k string, v int")
    s = spark.createDataFrame(small, "k string, w string")
    hot = heavy_keys(b, ["k"], SMALL)
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert _rows(salted_join(b, s, ["k"], how, hot, SMALL)) == _rows(b.join(s, ["k"], how)), how


@settings(max_examples=15, deadline=None)
@given(left=rows_small, right=rows_big)
def test_attach_equals_left_join(spark, left, right):
    l_df = spark.createDataFrame(left, "k string, w string")
    r_df = spark.createDataFrame(right, "k string, v int")
    hot = heavy_keys(r_df, ["k"], SMALL)
    got = attach(l_df, r_df, ["k"], hot, SMALL).select("k", "w", "v")
    assert _rows(got) == _rows(l_df.join(r_df, ["k"], "left").select("k", "w", "v"))


def test_single_pass_fallback_equals_split_and_union(spark):
    inputs = party.PartyInputs.read_parquet(spark, table_dir("odd"))
    prepared = party.prepared_lookup(inputs)
    for profile in lk.PROFILES:
        looked_up = party.lookup_exact(inputs, prepared=prepared)
        args = ("group_no", party.LOOKUP_ATTRIBUTES, party.REPRESENTATIVE_ORDER, profile)
        split = lk.matched(looked_up, "group_name").unionByName(
            lk.fallback(lk.rejects(looked_up, "group_name"), prepared, *args, block=3)
        )
        single = lk.with_fallback(looked_up, prepared, "group_no", "group_name", *args[1:], block=3)
        assert _rows(single) == _rows(split), profile


def test_plans_have_no_python_udf_or_cross_product(spark):
    inputs = party.PartyInputs.read_parquet(spark, table_dir("sf0.001"))
    for df in (party.master_fields(inputs), party.party_contracts(inputs),
               party.master_fields(inputs, party.CORRECTED)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_hot_key_rows_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    skew = SkewSettings(min_rows=100, max_keys=5, buckets=8, sample_fraction=1.0)
    big = spark.range(4000).select(
        F.when(F.col("id") % 10 != 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame([("hot", "x"), ("10", "y")], "k string, w string")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = salted_join(big, small, ["k"], "inner", heavy_keys(big, ["k"], skew), skew)
        tasks = out.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
        plain = big.join(small, ["k"], "inner").where(F.col("k") == "hot")
        plain_tasks = plain.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert plain_tasks == 1
    assert tasks > 1
    assert out.where(F.col("k") == "hot").count() == 3600


def test_sampled_detection_finds_the_hot_key(spark):
    from pyspark.sql import functions as F

    df = spark.range(100_000).select(
        F.when(F.col("id") % 5 < 2, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k")
    )
    skew = SkewSettings(min_rows=10_000, max_keys=10, sample_fraction=0.05)
    assert [r["k"] for r in heavy_keys(df, ["k"], skew).collect()] == ["hot"]


def test_results_do_not_depend_on_partition_count(spark):
    inputs = party.PartyInputs.read_parquet(spark, table_dir("odd"))
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(_rows(party.records(inputs.with_tables(
                    **{k: getattr(inputs, k).repartition(int(n) + 2) for k in inputs.__dataclass_fields__}
                ))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert results[0] == results[1]


def test_null_key_rows_of_a_left_join_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    big = spark.range(4000).select(
        F.when(F.col("id") % 10 != 0, F.lit(None)).otherwise(F.col("id").cast("string")).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame([("10", "x")], "k string, w string")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = salted_join(big, small, ["k"], "left")
        tasks = out.where(F.col("k").isNull()).select(F.spark_partition_id().alias("p")).distinct().count()
        rows = _rows(out)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert tasks > 1
    assert rows == _rows(big.join(small, ["k"], "left"))


def test_salt_width_follows_the_rows_of_a_key(spark):
    """A key with twice the rows is spread over twice the tasks."""
    skew = SkewSettings(min_rows=100, max_keys=5, sample_fraction=1.0, task_rows=50)
    big = spark.range(1900).selectExpr("case when id < 400 then 'a' when id < 1200 then 'b' else cast(id as string) end as k", "id as v")
    hot = heavy_keys(big, ["k"], skew)
    assert {r.k: r[WIDTH] for r in hot.collect()} == {"a": 8, "b": 16}
    small = spark.createDataFrame([("a", 1), ("b", 2), ("1300", 3)], "k string, w int")
    assert _rows(salted_join(big, small, ["k"], "inner", hot, skew, ["v"])) == _rows(big.join(small, "k"))
