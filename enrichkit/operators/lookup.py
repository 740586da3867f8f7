"""Exact lookups with a coarser-key fallback for rejected rows.

The pattern: look each row up on a fine key (group and account); rows whose
lookup gave no value for a flag column are *rejects*; rejects are retried on a
coarse key (group alone) and recombined with the matched rows.  Two fallback
semantics are supported:

``as_written``
    each reject is repeated once per lookup row of its group and gains no
    attribute (this reproduces the legacy job's output exactly);
``corrected``
    each reject appears once, and NULL attributes are filled from the group's
    representative lookup row (the first one in a fixed attribute order).

In both, rejects whose group is unknown to the lookup are dropped.

Scale notes: the fallback never joins rejects to the raw lookup rows, which
would be a many-to-many join on a key that can hold a large share of all rows.
The lookup is first reduced per group (a row count, or a representative row),
with partial aggregation before the shuffle.  For ``as_written`` the count is
cut into blocks of at most ``block`` copies, the many-to-one join attaches the
blocks, and the copies are generated locally with a bounded ``explode``.
Callers that only count rows ask for the number of copies instead of the copies
(:data:`COPIES`), and nothing is repeated at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.operators.joins import salted_join
from enrichkit.session import DEFAULT_SKEW, SkewSettings

AS_WRITTEN = "as_written"
CORRECTED = "corrected"
PROFILES = (AS_WRITTEN, CORRECTED)

#: Column of a counted table: how many equal rows a row stands for.
COPIES = "copies"

_COPIES = "_ek_copies"
_FB_KEY = "_ek_fallback_key"
_REPEAT = "_ek_repeat"


def check_profile(profile: str) -> str:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, not {profile!r}")
    return profile


def lookup_exact(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    hot: DataFrame | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
    spread_on: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``attributes`` of ``lookup`` to ``df`` on exact ``keys``.

    Each row of ``df`` appears once per matching lookup row, or once with NULL
    attributes.  Hot keys of ``df`` (a bounded table, see ``heavy_keys``) are
    salted so a heavily referenced key does not land in one task.
    """
    right = lookup.select(*keys, *attributes)
    return salted_join(df, right, list(keys), "left", hot, skew, spread_on)


def matched(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose lookup flag column is not NULL."""
    return df.where(F.col(flag).isNotNull())


def rejects(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose lookup flag column is NULL (the complement of :func:`matched`)."""
    return df.where(F.col(flag).isNull())


def row_copies(df: DataFrame) -> Column:
    """How many rows each row of ``df`` stands for: its :data:`COPIES`, or one in a plain table."""
    return F.col(COPIES) if COPIES in df.columns else F.lit(1).cast("bigint")


def group_copies(lookup: DataFrame, group: str) -> DataFrame:
    """Per group, its number of lookup rows."""
    return lookup.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias(_COPIES))


def repeated(df: DataFrame, block: int = 1024) -> DataFrame:
    """Each row of a counted table as often as its :data:`COPIES` say, made in blocks of at most ``block``."""
    cols, n, done = [c for c in df.columns if c != COPIES], F.col(COPIES), F.col("_ek_done")
    blocks = df.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1, F.lit(block).cast("bigint"))).alias("_ek_done"))
    size = F.least(n - done, F.lit(block)).cast("int")
    return blocks.select(*cols, F.explode(F.array_repeat(F.lit(0), size)).alias(_REPEAT)).drop(_REPEAT)


def group_copy_blocks(lookup: DataFrame, group: str, block: int = 1024) -> DataFrame:
    """Per group, blocks of copies whose sizes add up to the group's row count.

    Each group with ``n`` lookup rows yields ``ceil(n / block)`` rows
    ``(group, copies)``, so no single row ever expands into more than
    ``block`` copies.
    """
    counts = group_copies(lookup, group).withColumnRenamed(_COPIES, "_ek_n")
    n = F.col("_ek_n")
    blocks = counts.select(group, n, F.explode(F.sequence(F.lit(0), F.floor((n - 1) / block).cast("int"))).alias("_b"))
    return blocks.select(group, F.least(F.lit(block).cast("long"), n - F.col("_b") * block).alias(_COPIES))


def group_representatives(lookup: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """The first lookup row of each group by ``order`` (ascending, NULLs last).

    Computed with ``min`` over a struct of (is-null flag, value) pairs, a
    partial aggregate, so a huge group costs one row per task before the
    shuffle.  Rows equal in all ``order`` columns are interchangeable.
    """
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"{c}_is_null"), F.col(c).alias(c)]
    best = lookup.where(F.col(group).isNotNull()).groupBy(group).agg(F.min(F.struct(*parts)).alias("_ek_rep"))
    return best.select(group, *[F.col(f"_ek_rep.{c}").alias(c) for c in order])


def _join_groups(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str,
    hot: DataFrame | None,
    skew: SkewSettings,
) -> DataFrame:
    """Join the per-group table to the rows; hot groups of ``big`` are salted.

    The per-group table has one row (or a few blocks) per group.  Adaptive
    execution broadcasts it at run time when its measured size is small;
    otherwise the salted shuffle join spreads the rows of hot groups.
    """
    return salted_join(big, small, [key], how, hot, skew, [c for c in big.columns if c != key])


def fallback(
    rejected: DataFrame,
    lookup: DataFrame,
    group: str,
    fill: Sequence[str],
    order: Sequence[str],
    profile: str = AS_WRITTEN,
    hot_groups: DataFrame | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
    block: int = 1024,
) -> DataFrame:
    """Retry rejected rows on the coarse ``group`` key alone.

    ``as_written``: each reject is repeated once per lookup row with an equal
    group and keeps its own columns.  ``corrected``: each reject appears once,
    each ``fill`` column taking the reject's value if not NULL, else the
    group representative's (first row by ``order``).  Rejects whose group is
    unknown (or NULL) are dropped.
    """
    check_profile(profile)
    cols = rejected.columns
    if profile == AS_WRITTEN:
        blocks = group_copy_blocks(lookup, group, block).withColumnRenamed(group, _FB_KEY)
        keyed = rejected.withColumn(_FB_KEY, F.col(group))
        joined = _join_groups(keyed, blocks, _FB_KEY, "inner", _hot_as(hot_groups, group), skew)
        return joined.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col(_COPIES).cast("int"))).alias(_REPEAT)).drop(
            _REPEAT
        )
    reps = group_representatives(lookup, group, order).select(
        F.col(group).alias(_FB_KEY), *[F.col(c).alias(f"_ek_rep_{c}") for c in fill]
    )
    keyed = rejected.withColumn(_FB_KEY, F.col(group))
    joined = _join_groups(keyed, reps, _FB_KEY, "inner", _hot_as(hot_groups, group), skew)
    filled = {c: F.coalesce(F.col(c), F.col(f"_ek_rep_{c}")) for c in fill}
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in cols])


def _hot_as(hot: DataFrame | None, group: str) -> DataFrame | None:
    if hot is None:
        return None
    return hot.withColumnRenamed(group, _FB_KEY)


def with_fallback(
    looked_up: DataFrame,
    lookup: DataFrame,
    group: str,
    flag: str,
    fill: Sequence[str],
    order: Sequence[str],
    profile: str = AS_WRITTEN,
    hot_groups: DataFrame | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
    block: int = 1024,
    counted: bool = False,
) -> DataFrame:
    """Matched rows plus the fallback of the rejects, in one pass.

    Equal as a multiset to ``matched(looked_up) UNION ALL fallback(rejects(looked_up))``
    but reads ``looked_up`` once: the per-group table is left-joined on a key
    that is NULL for matched rows, then each row is kept once (matched), kept
    ``copies`` times (``as_written`` reject) or once with filled attributes
    (``corrected`` reject), and dropped when its group is unknown.  With ``counted``
    each row appears once and its :data:`COPIES` say how often it would be repeated.
    """
    check_profile(profile)
    cols = looked_up.columns
    is_reject = F.col(flag).isNull()
    keyed = looked_up.withColumn(_FB_KEY, F.when(is_reject, F.col(group)))
    hot = _hot_as(hot_groups, group)
    if profile == AS_WRITTEN and counted:
        groups = group_copies(lookup, group).withColumnRenamed(group, _FB_KEY)
        joined = _join_groups(keyed, groups, _FB_KEY, "left", hot, skew)
        copies = F.when(is_reject, F.col(_COPIES)).otherwise(F.lit(1).cast("bigint"))
        return joined.select(*cols, copies.alias(COPIES)).where(F.col(COPIES).isNotNull())
    if profile == AS_WRITTEN:
        blocks = group_copy_blocks(lookup, group, block).withColumnRenamed(group, _FB_KEY)
        joined = _join_groups(keyed, blocks, _FB_KEY, "left", hot, skew)
        repeat = F.when(~is_reject, F.lit(1)).otherwise(F.col(_COPIES).cast("int"))
        return (
            joined.where(repeat.isNotNull())
            .select(*cols, F.explode(F.array_repeat(F.lit(0), repeat)).alias(_REPEAT))
            .drop(_REPEAT)
        )
    reps = group_representatives(lookup, group, order).select(
        F.col(group).alias(_FB_KEY), F.lit(True).alias("_ek_known"), *[F.col(c).alias(f"_ek_rep_{c}") for c in fill]
    )
    joined = _join_groups(keyed, reps, _FB_KEY, "left", hot, skew)
    filled = {c: F.coalesce(F.col(c), F.col(f"_ek_rep_{c}")) for c in fill}
    keep = ~is_reject | F.col("_ek_known").isNotNull()
    once = [F.lit(1).cast("bigint").alias(COPIES)] if counted else []
    return joined.where(keep).select(*[filled[c].alias(c) if c in filled else F.col(c) for c in cols], *once)
