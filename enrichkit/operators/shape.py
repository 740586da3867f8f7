"""Column mapping, splitting, placeholders and record formatting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.columns import split_prefix, split_suffix


class MissingColumnError(ValueError):
    """A required source column is absent from an input table."""


def resolve_column(df: DataFrame, names: Sequence[str], table: str = "input") -> str:
    """The actual column of ``df`` matching any of ``names``, case-insensitively."""
    by_lower = {c.lower(): c for c in df.columns}
    for name in names:
        found = by_lower.get(name.lower())
        if found is not None:
            return found
    raise MissingColumnError(f"{table}: none of the columns {list(names)} is present (have {df.columns})")


def conform(df: DataFrame, mapping: Mapping[str, Sequence[str]], table: str = "input") -> DataFrame:
    """Select and rename columns to working names.

    ``mapping`` maps each working name to the source header names it may have;
    headers match case-insensitively, extra source columns are dropped and a
    missing required column raises :class:`MissingColumnError`.
    """
    cols = [F.col(resolve_column(df, sources, table)).cast("string").alias(name) for name, sources in mapping.items()]
    return df.select(*cols)


def add_placeholders(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Append always-NULL text columns."""
    return df.select("*", *[F.lit(None).cast("string").alias(n) for n in names])


def split_once(df: DataFrame, column: str, into: tuple[str, str], sep: str = ":") -> DataFrame:
    """Add two columns: the text before the first ``sep`` and the text after it.

    Without ``sep`` the first part is the whole text and the second ``''``;
    NULL gives NULL for both.  Nothing is trimmed.
    """
    first, second = into
    return df.withColumns({first: split_prefix(column, sep), second: split_suffix(column, sep)})


def split_fields(df: DataFrame, column: str, names: Sequence[str], sep: str = "|", flag: str = "split_ok") -> DataFrame:
    """Split a fixed-position delimited column back into named fields.

    Rows that split into exactly ``len(names)`` parts get the parts (an empty
    part stays ``''``) and ``flag`` true; other rows get NULL fields and
    ``flag`` false.
    """
    parts = F.split(F.col(column), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
    ok = F.size(parts) == F.lit(len(names))
    fields = [F.when(ok, parts.getItem(i)).alias(n) for i, n in enumerate(names)]
    return df.select("*", *fields, ok.alias(flag))


def preview(df: DataFrame, n: int = 5, order_by: str | None = "record", copies: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (copies counted separately).

    ``copies`` names the column of a counted table that says how many equal rows each
    row stands for; only the ``n`` first of them are repeated.
    """
    if copies:
        repeats = F.array_repeat(F.lit(0), F.least(F.col(copies), F.lit(n)).cast("int"))
        df = preview(df, n, order_by).withColumn(copies, F.explode(repeats)).drop(copies)
    if order_by is None:
        return df.limit(n)
    return df.orderBy(F.col(order_by).asc()).limit(n)
