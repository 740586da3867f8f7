"""Scalar edge cases of the column functions and row guards."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from enrichkit.functions.columns import composite_key, parse_timestamp, to_delimited
from enrichkit.operators.rows import key_guard
from enrichkit.operators.shape import split_fields, split_once


def test_split_once(spark):
    rows = [("a:b",), ("a",), ("a:b:c",), (":b",), ("a:",), (None,), ("NULL",)]
    df = split_once(spark.createDataFrame(rows, "ref string"), "ref", ("g", "a"))
    got = {r["ref"]: (r["g"], r["a"]) for r in df.collect()}
    assert got == {
        "a:b": ("a", "b"), "a": ("a", ""), "a:b:c": ("a", "b:c"), ":b": ("", "b"), "a:": ("a", ""),
        None: (None, None), "NULL": ("NULL", ""),
    }


def test_composite_key(spark):
    ids = ["7", "007", "1.5", None, "0", "-1", "0.5", "abc", "1e2", "3000000000", " 7", "+7", "1.", "7\n"]
    df = spark.createDataFrame([(i,) for i in ids], "id string").select(
        "id", composite_key(F.lit("1"), F.col("id")).alias("k")
    )
    got = {r["id"]: r["k"] for r in df.collect()}
    assert got == {
        "7": "1~7", "007": "1~007", "1.5": "1~1.5", None: "", "0": None, "-1": None, "0.5": None,
        "abc": None, "1e2": None, "3000000000": None, " 7": None, "+7": "1~+7", "1.": None, "7\n": None,
    }


def test_key_guard(spark):
    values = ["7", "00", "abc", "NULL", "0", "-1", "+7", " 7", None, ""]
    kept = {r["c"] for r in key_guard(spark.createDataFrame([(v,) for v in values], "c string"), "c").collect()}
    assert kept == {"7", "00", "abc", "NULL"}


def test_to_delimited(spark):
    df = spark.createDataFrame([("a", None, "", "b", None)], "c1 string, c2 string, c3 string, c4 string, c5 string")
    cols = df.columns
    row = df.select(to_delimited(cols).alias("skip"), to_delimited(cols, keep_positions=True).alias("keep")).first()
    assert row["skip"] == "a||b"
    assert row["keep"] == "a|||b|"


def test_parse_timestamp_shapes(spark):
    values = ["2020-01-01", "2020-01-01 10:11:12", "2020-01-01 10:11:12.123", "2020-01-01T10:11:12",
              "01/02/2020", " 2020-01-01", "2020-1-1", "2021-02-30", "NULL", None, "2020-01-01\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", parse_timestamp("v").alias("t"))
    readable = {r["v"] for r in df.collect() if r["t"] is not None}
    assert readable == {"2020-01-01", "2020-01-01 10:11:12", "2020-01-01 10:11:12.123", "2020-01-01T10:11:12"}


def test_split_fields_round_trip(spark):
    names = [f"f{i}" for i in range(4)]
    # made-up records for the test: one clean, one whose value held the delimiter
    df = spark.createDataFrame([("a||c|d",), ("a|b|c|d|e",)], "record string")
    rows = {r["record"]: r for r in split_fields(df, "record", names).collect()}
    assert rows["a||c|d"]["split_ok"] and rows["a||c|d"]["f1"] == ""
    assert not rows["a|b|c|d|e"]["split_ok"] and rows["a|b|c|d|e"]["f0"] is None


def _party_key_by_hand(cls, id_):
    """The party key rule written out in plain Python, for comparison."""
    import re

    if id_ is None:
        return ""
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]+)?", id_)
    if not m:
        return None
    n = int(m.group(1))
    if not (-(2**31) <= n < 2**31) or n <= 0:
        return None
    return id_ if cls is None else f"{cls}~{id_}"


def _split_by_hand(ref):
    if ref is None:
        return (None, None)
    head, sep, tail = ref.partition(":")
    return (head, tail if sep else "")


ID_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"[+-]?[0-9]{1,12}(\.[0-9]{0,3})?", fullmatch=True),
    st.text(alphabet="0123456789.+-eX :", max_size=8),
)


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["1", "3150", None]), ID_TEXT), min_size=1, max_size=30))
def test_composite_key_matches_rule(spark, rows):
    df = spark.createDataFrame(rows, "c string, i string").select("c", "i", composite_key("c", "i").alias("k"))
    for r in df.collect():
        assert r["k"] == _party_key_by_hand(r["c"], r["i"]), (r["c"], r["i"])


@settings(max_examples=25, deadline=None)
@given(refs=st.lists(st.one_of(st.none(), st.text(alphabet="ab:  1", max_size=8)), min_size=1, max_size=30))
def test_split_once_matches_rule(spark, refs):
    df = split_once(spark.createDataFrame([(r,) for r in refs], "ref string"), "ref", ("g", "a"))
    for r in df.collect():
        assert (r["g"], r["a"]) == _split_by_hand(r["ref"]), r["ref"]
