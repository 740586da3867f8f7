"""Column expressions used by the enrichment operators.

Every function returns a :class:`~pyspark.sql.Column` built from Spark
built-ins, so it runs inside whole-stage code generation and is safe under
ANSI mode (no implicit cast can raise).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four-letter text that extracts use for "no value" in some fields.
TEXT_NULL = "NULL"

# Defaults that stand in for an open start or end of a validity interval.
OPEN_START = "1800-01-01 00:00:00.000"
OPEN_END = "2100-01-01 00:00:00.000"

# Timestamp shapes accepted in validity bounds: yyyy-MM-dd, optionally
# followed by ' ' or 'T' and HH:mm:ss with an optional fraction.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?\z"

# Ids that have an integer part: optional sign, digits, optional '.digits'.
INTEGER_ID_SHAPE = r"^([+-]?[0-9]+)([.][0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_null(c, default: str) -> Column:
    """Replace SQL NULL by ``default``."""
    return F.coalesce(_col(c), F.lit(default))


def replace_sentinel(c, replacement: str, sentinel: str = TEXT_NULL) -> Column:
    """Replace values equal to ``sentinel`` (exact text) by ``replacement``.

    SQL NULL and any other text, including ``'null'`` or ``' NULL'``, pass
    through unchanged.
    """
    c = _col(c)
    return F.when(c == F.lit(sentinel), F.lit(replacement)).otherwise(c)


def parse_timestamp(c) -> Column:
    """Read text as a naive (UTC) timestamp, or NULL if it has another shape.

    Only the shapes in :data:`TIMESTAMP_SHAPE` are read; impossible calendar
    dates such as ``2021-02-30`` also give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def interval_bound(c, open_value: str) -> Column:
    """A validity bound as a timestamp, with SQL NULL or ``'NULL'`` as open.

    Returns NULL (which excludes the row from interval tests) when the text is
    present but unreadable.
    """
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit(TEXT_NULL)), F.lit(open_value).try_cast("timestamp_ntz")).otherwise(
        parse_timestamp(c)
    )


def parse_date(c) -> Column:
    """Read text written ``yyyy-MM-dd`` as a date; NULL for other shapes and impossible dates."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))


def as_of_instant(as_of: str | datetime) -> datetime:
    """An ``as_of`` instant as a naive UTC ``datetime``.

    Takes a ``datetime``, ISO text such as ``2021-06-01 00:00:00+02:00``, or
    ``"now"`` for the current time.  An instant without a time zone is UTC; text that
    is none of these raises ``ValueError``.
    """
    if as_of == "now":
        as_of = datetime.now(timezone.utc)
    elif isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
    return as_of


def as_of_literal(as_of: str | datetime) -> Column:
    """An ``as_of`` instant (see :func:`as_of_instant`) as a naive UTC timestamp literal."""
    return F.lit(as_of_instant(as_of).isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_between(lower: Column, upper: Column, as_of: str | datetime) -> Column:
    """True when ``lower <= as_of <= upper``; NULL bounds give NULL (false)."""
    instant = as_of_literal(as_of)
    return (lower <= instant) & (instant <= upper)


def integer_part(c) -> Column:
    """The integer part of an id as a 32-bit int, NULL if none or overflowing."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_ID_SHAPE), F.regexp_extract(c, INTEGER_ID_SHAPE, 1).try_cast("int"))


def composite_key(class_col, id_col, sep: str = "~") -> Column:
    """``class~id`` for ids with a positive integer part.

    ``''`` when the id is NULL and NULL for zero, negative, non-numeric or
    overflowing ids.  A NULL class is skipped, leaving the id alone.
    """
    class_col, id_col = _col(class_col), _col(id_col)
    return F.when(id_col.isNull(), F.lit("")).when(integer_part(id_col) > 0, F.concat_ws(sep, class_col, id_col))


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def remove_white_space(c) -> Column:
    """Remove all Unicode white space, also between other characters."""
    return F.regexp_replace(_col(c), r"\p{IsWhite_Space}", "")


def split_prefix(c, sep: str = ":") -> Column:
    """Text before the first ``sep``, or all of it when there is none."""
    return F.substring_index(_col(c), sep, 1)


def split_suffix(c, sep: str = ":") -> Column:
    """Text after the first ``sep``, or ``''`` when there is none."""
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(pos == 0, F.lit("")).otherwise(F.substr(c, pos + F.lit(len(sep))))


def to_delimited(cols, sep: str = "|", keep_positions: bool = False) -> Column:
    """Join columns into one text with ``sep``.

    With ``keep_positions`` False, NULL values are skipped together with their
    separator (later fields shift left); with True, NULL becomes ``''`` so
    every record has the same number of separators.  Nothing is escaped.
    """
    parts = [_col(c) for c in cols]
    if keep_positions:
        parts = [F.coalesce(p, F.lit("")) for p in parts]
    return F.concat_ws(sep, *parts)


def is_blank(c) -> Column:
    """True for non-NULL values that are empty or only white space."""
    c = _col(c)
    return c.isNotNull() & (F.regexp_replace(c, "[ \\t\\u00a0]", "") == F.lit(""))


def is_padded(c) -> Column:
    """True for non-blank values with leading or trailing white space."""
    c = _col(c)
    return c.rlike("^[ \\t\\u00a0]|[ \\t\\u00a0]\\z") & ~is_blank(c)


def strip_white(c) -> Column:
    """Strip leading and trailing space, tab and no-break space."""
    return F.regexp_replace(_col(c), "^[ \\t\\u00a0]+|[ \\t\\u00a0]+\\z", "")
