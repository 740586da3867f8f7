"""Skew-aware joins: size-checked broadcasts, salted hot keys, decoding.

Party data is heavily skewed: one association organisation owns a large
share of all roles and contacts, and one association group is referenced by
a large share of contracts.  A plain sort-merge join sends every row of such
a key to one task.  The helpers here keep those joins spread out:

* :func:`heavy_keys` finds the hot keys of a table with a distributed count
  (partially aggregated before the shuffle) and keeps at most a fixed number
  of them, so the hot-key table has a proven size bound and can be broadcast.
* :func:`salted_join` spreads the rows of hot keys of the large side over
  many salt buckets and copies the other side's rows of those keys to every
  bucket.  Cold keys are joined exactly as before (salt 0).
* :func:`attach` is a left join whose *right* side may hold hot keys.  Spark
  can split a skewed partition only on the preserved side of an outer join,
  so the join is rewritten as a (salted) inner join plus the left rows whose
  key has no partner, found with an anti join against the right side's
  distinct keys (pre-aggregated before the shuffle).
* :func:`without_partner` is an anti join that keeps rows with a NULL key
  part without shuffling them; in preserved (left and anti) salted joins such
  rows are spread over a wide salt range instead of all hashing to one task.
* :func:`bounded_broadcast` broadcasts a table only after a bounded count
  proves it is small; otherwise the caller's shuffle join is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.functions.columns import trim_spaces
from enrichkit.session import DEFAULT_SKEW, SkewSettings

#: Column of a hot-key table: over how many salts a key is spread.
WIDTH = "_ek_width"
_HOT = "_ek_hot"
_SALT = "_ek_salt"
# Salt range for preserved rows whose key has a NULL part (they match nothing).
_NULL_SPREAD = 1 << 16


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Runs a bounded job: Spark scans partitions incrementally until it has
    ``max_rows + 1`` rows, and only a constant column of at most that many
    rows reaches the driver, so the check stays cheap on a large table.
    """
    return len(df.select(F.lit(1).alias("_ek_one")).take(max_rows + 1)) <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``broadcast(df)`` if ``df`` is proven to hold at most ``max_rows`` rows, else None."""
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return None


def salt_width(rows: Column, skew: SkewSettings) -> Column:
    """Salts for a key of so many (sampled) rows: one for each ``task_rows``, two at least."""
    width = F.ceil(rows / F.lit(skew.sample_fraction * skew.task_rows))
    return F.least(F.greatest(width, F.lit(2)), F.lit(skew.max_width)).cast("int").alias(WIDTH)


def per_kind_heavy_keys(df: DataFrame, kind: str, keys: Sequence[str], skew: SkewSettings = DEFAULT_SKEW) -> list:
    """Hot keys of several key kinds tagged in one table, counted in one job.

    ``df`` holds a ``kind`` column and the key columns; each kind's keys are
    thresholded as in :func:`heavy_keys` and at most ``skew.max_keys`` of each
    kind (the most frequent) come back to the driver as rows, with their salt width.
    """
    fraction = skew.sample_fraction
    rows = df.where(_all_not_null(keys))
    threshold = skew.min_rows
    if fraction < 1.0:
        rows = rows.sample(False, fraction, seed=29)
        threshold = max(1, int(skew.min_rows * fraction / 2))
    counts = rows.groupBy(kind, *keys).agg(F.count(F.lit(1)).alias("_ek_rows")).where(F.col("_ek_rows") >= threshold)
    rank = F.row_number().over(Window.partitionBy(kind).orderBy(F.col("_ek_rows").desc()))
    ranked = counts.select(kind, *keys, salt_width(F.col("_ek_rows"), skew), rank.alias("_ek_rank"))
    return ranked.where(F.col("_ek_rank") <= skew.max_keys).select(kind, *keys, WIDTH).collect()


def heavy_keys(df: DataFrame, keys: Sequence[str], skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Keys of ``df`` with at least ``skew.min_rows`` rows, the most frequent first.

    At most ``skew.max_keys`` keys are returned, so the result is small enough
    to broadcast whatever the size of ``df``.  NULL keys are never hot: they
    match nothing in an equi-join.  With ``skew.sample_fraction`` below 1 the
    keys are counted on a seeded Bernoulli sample against a threshold scaled
    to the sample (with a factor-two margin).  :data:`WIDTH` holds over how many
    salts a key is spread, in proportion to its rows.
    """
    fraction = skew.sample_fraction
    rows = df.where(_all_not_null(keys)).select(*keys)
    threshold = skew.min_rows
    if fraction < 1.0:
        rows = rows.sample(False, fraction, seed=29)
        threshold = max(1, int(skew.min_rows * fraction / 2))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ek_rows"))
    return (
        counts.where(F.col("_ek_rows") >= F.lit(threshold))
        .orderBy(F.col("_ek_rows").desc())
        .limit(skew.max_keys)
        .select(*keys, salt_width(F.col("_ek_rows"), skew))
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
    spread_on: Sequence[str] = (),
) -> DataFrame:
    """Join ``big`` to ``small`` on equal ``keys``, spreading hot keys of ``big``.

    ``how`` is ``'inner'``, ``'left'`` (``big`` preserved), ``'left_semi'`` or
    ``'left_anti'``.  ``hot`` is a bounded table of hot key values, usually
    from :func:`heavy_keys`; without its :data:`WIDTH` column each key is spread
    over ``skew.buckets`` salts.  Rows of a hot key in ``big`` get a salt from a
    hash of the key, the input partition and the ``spread_on`` columns, so a
    hot key read from many partitions spreads out, and rows within one
    partition spread when ``spread_on`` names columns that vary between
    them.  Only columns the caller needs anyway should be named, so that
    column pruning still reaches the scans.  ``small``'s rows of a hot key are
    copied to every salt.  When ``big`` is preserved (left and anti
    joins), rows with a NULL key part, which match nothing, are spread over a
    wide salt range instead of all hashing to one task.  The result is the
    same multiset as the plain join.  Column names other than ``keys`` must
    not overlap.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"salted_join supports inner, left, left_semi and left_anti joins, not {how!r}")
    keys = list(keys)
    preserved = how in ("left", "left_anti")
    if hot is None and not preserved:
        return big.join(small, keys, how)
    big_cols = big.columns
    row_hash = F.xxhash64(*[F.col(c) for c in (*keys, *spread_on)], F.spark_partition_id())
    if hot is not None:
        width = F.col(WIDTH) if WIDTH in hot.columns else F.lit(skew.buckets)
        flags = F.broadcast(hot.select(*keys, width.alias(_HOT)))
        flagged_big = big.join(flags, keys, "left")
        width = F.col(_HOT)
        copies = F.when(width.isNotNull(), F.sequence(F.lit(0), width - 1)).otherwise(F.array(F.lit(0)))
        spread_small = small.join(flags, keys, "left").select(*small.columns, F.explode(copies).alias(_SALT))
    else:
        flagged_big = big
        width = F.lit(None).cast("int")
        # a generated (not constant) salt keeps the salt an equi-join key
        spread_small = small.select(*small.columns, F.explode(F.array(F.lit(0))).alias(_SALT))
    salt = (
        F.when(~_all_not_null(keys), F.pmod(row_hash, F.lit(_NULL_SPREAD)))
        .when(width.isNotNull(), F.pmod(row_hash, width))
        .otherwise(F.lit(0))
        .cast("int")
    )
    salted_big = flagged_big.select(*big_cols, salt.alias(_SALT))
    return salted_big.join(spread_small, [*keys, _SALT], how).drop(_SALT)


def without_partner(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
) -> DataFrame:
    """Rows of ``df`` whose key equals no key of ``keys_df`` (NULL parts match nothing).

    Rows with a NULL key part are kept without entering the join (a shuffle
    would send all of them to one task); the others are anti-joined against
    the distinct keys of ``keys_df``, salting hot keys of ``df``.
    """
    keys = list(keys)
    distinct_keys = keys_df.select(*keys).where(_all_not_null(keys)).distinct()
    keyed = salted_join(df.where(_all_not_null(keys)), distinct_keys, keys, "left_anti", hot, skew)
    return keyed.select(*df.columns).unionByName(df.where(~_all_not_null(keys)))


def attach(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
) -> DataFrame:
    """Left join ``right`` to ``left`` on equal ``keys``; ``right`` may be skewed.

    Every left row appears once per matching right row, or once with NULL
    right columns when nothing matches (NULL keys match nothing).  The result
    has ``left``'s columns followed by ``right``'s non-key columns.
    """
    keys = list(keys)
    right_extra = [c for c in right.columns if c not in keys]
    matched = salted_join(right, left, keys, "inner", hot, skew).select(*left.columns, *right_extra)
    right_types = dict(right.dtypes)
    right_keys = right.select(*keys).where(_all_not_null(keys)).distinct()
    keyed = left.where(_all_not_null(keys)).join(right_keys, keys, "left_anti")
    unkeyed = left.where(~_all_not_null(keys))
    nulls = [F.lit(None).cast(right_types[c]).alias(c) for c in right_extra]
    unmatched = keyed.select(*left.columns, *nulls).unionByName(unkeyed.select(*left.columns, *nulls))
    return matched.unionByName(unmatched)


def decode(
    df: DataFrame,
    codes: DataFrame,
    mapping: Mapping[str, str],
    code_col: str = "code",
    label_col: str = "label",
    skew: SkewSettings = DEFAULT_SKEW,
) -> DataFrame:
    """Add one label column per code column by left joins to a code table.

    ``mapping`` maps a code column of ``df`` to the name of its label column.
    Codes compare as exact text; an unknown or NULL code gives a NULL label and
    a code listed twice gives one row per label.  The code table is broadcast
    when a bounded count proves it small, which also avoids shuffling the large
    side on a low-cardinality code; otherwise the joins are shuffled and
    adaptive execution splits skewed codes on the preserved side.
    """
    pairs = codes.select(F.col(code_col).alias("_ek_code"), F.col(label_col).alias("_ek_label"))
    small_enough = row_count_at_most(pairs, skew.broadcast_rows)
    for source, label in mapping.items():
        key = f"_ek_code_{label}"
        right = pairs.select(F.col("_ek_code").alias(key), F.col("_ek_label").alias(label))
        if small_enough:
            right = F.broadcast(right)
        df = df.join(right, F.col(source) == F.col(key), "left").drop(key)
    return df


def attach_trimmed(
    df: DataFrame,
    other: DataFrame,
    left_key: str,
    right_key: str,
    where: Column | None = None,
) -> DataFrame:
    """Left join on trimmed (U+0020 only) key equality, filtering ``other`` first.

    The ``where`` condition on ``other`` belongs to the join condition: rows of
    ``df`` without a qualifying partner are kept with NULL ``other`` columns.
    Rows of ``df`` with a NULL key are spread over many tasks (see
    :func:`salted_join`).
    """
    if where is not None:
        other = other.where(where)
    key = "_ek_trimmed_key"
    joined = salted_join(
        df.withColumn(key, trim_spaces(df[left_key])), other.withColumn(key, trim_spaces(other[right_key])), [key], "left"
    )
    return joined.drop(key)
