"""Row filters and the per-key aggregate used by the enrichment stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.columns import OPEN_END, OPEN_START, as_of_between, interval_bound


def require_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is not SQL NULL (the text ``'NULL'`` is a value)."""
    return df.where(F.col(column).isNotNull())


def key_guard(df: DataFrame, column: str, floor: str = "0") -> DataFrame:
    """Keep rows whose ``column`` sorts after ``floor`` in binary text order.

    With the default floor, ``'00'``, ``'abc'`` and ``'NULL'`` pass while
    ``'0'``, ``''``, ``'-1'``, ``'+7'``, ``' 7'`` and SQL NULL fail.
    """
    return df.where(F.col(column) > F.lit(floor))


def valid_at(df: DataFrame, start: str, end: str, as_of: str) -> DataFrame:
    """Keep rows whose validity interval ``[start, end]`` contains ``as_of``.

    SQL NULL or the text ``'NULL'`` is an open end; other bounds must read as
    timestamps (see :func:`~enrichkit.functions.columns.parse_timestamp`),
    otherwise the row is excluded.  Both ends are inclusive.
    """
    lower = interval_bound(start, OPEN_START)
    upper = interval_bound(end, OPEN_END)
    return df.where(as_of_between(lower, upper, as_of))


def group_max(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Greatest non-NULL ``value`` per key in binary order (NULL if all NULL).

    The aggregate runs partially before the shuffle, so a key holding a large
    share of the rows costs one row per task, not one task for all its rows.
    """
    return df.groupBy(*keys).agg(F.max(value).alias(alias or value))
