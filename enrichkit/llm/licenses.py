"""Recognise licences by the digests of their canonical texts.

Copies of a licence differ in case, punctuation, line breaks, spelling and the
name in the copyright line.  The canonical form drops those differences, so that
copies share a digest and one hash join finds them among any number of known
licences.  A document is compared as a whole, and each of its lines as a notice.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm.license_texts import LICENSE_TEXTS

#: Spellings that mean the same in a licence, without punctuation.
EQUIVALENT = {
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "organisation": "organization",
    "merchantibility": "merchantability",
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "per cent": "percent",
    "https": "http",
}
# Words that a licence, or its terms below a copyright statement, can begin with.
_BEGINNINGS = {"everyone is permitted"} | {
    " ".join(re.findall(r"[a-z0-9]+", text[:200].lower())[:3]) for texts in LICENSE_TEXTS.values() for text in texts
} - {"all rights reserved"}
_BEGINNING = f" (?:{'|'.join(sorted(_BEGINNINGS))})\\b"
_MARK = r"(?:^| )(?:copyright(?! (?:holder|notice|license|statement|law|interest|and|or)s?\b)(?: c\b)?+|c(?= (?:19|20)\d\d\b))"
# Statements such as "copyright c 2020 some name all rights reserved", up to where a licence begins or the text ends.
_RESERVED = " all rights reserved"
_COPYRIGHT = f"(?:{_MARK}(?:(?!{_MARK}|{_BEGINNING}|{_RESERVED}) [^ ]+){{0,20}}+(?:{_RESERVED})?+)++(?={_BEGINNING}|$)"


def _same_spelling(text: Column) -> Column:
    for spelling, same in EQUIVALENT.items():
        text = F.replace(text, F.lit(spelling), F.lit(same))
    return text


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line: lower-case words with single spaces; empty lines are dropped."""
    text = F.replace(F.lower(text), F.lit("©"), F.lit(" copyright "))
    text = _same_spelling(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def digest(lines: Column) -> Column:
    """Digest of a whole text from its canonical lines, wherever they break, without its copyright statements."""
    text = _same_spelling(F.array_join(lines, " "))
    return F.sha2(F.trim(F.regexp_replace(text, _COPYRIGHT, "")), 256)


def known_licenses(spark: SparkSession, texts: Mapping[str, Sequence[str]] = LICENSE_TEXTS) -> DataFrame:
    """Digests of known licences: ``digest`` and ``license``, one row per digest."""
    rows = [(name, text) for name, several in texts.items() for text in several]
    values = ", ".join(f"(:name{i}, :text{i})" for i in range(len(rows)))
    named = {f"{part}{i}": value for i, row in enumerate(rows) for part, value in zip(("name", "text"), row)}
    table = spark.sql(f"SELECT * FROM VALUES {values} AS t(license, text)", args=named)
    return table.select(digest(canonical_lines(F.col("text"))).alias("digest"), "license").dropDuplicates(["digest"])


def scan_licenses(docs: DataFrame, known: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find known licences in whole texts.

    ``known`` has ``digest`` and ``license``; when Spark measures it to be small it is
    sent to the executors, otherwise both sides meet by digest.  Returns a row for
    each document: ``doc_id``, ``license`` (the one that the whole text is, else
    NULL), ``notices`` (sorted names of licences that single lines state) and
    ``n_notices`` (the number of those lines).  Rows with the same id are one
    document; NULL and empty texts state nothing, other columns are ignored, and an
    empty table gives no rows.
    """
    lines = canonical_lines(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("doc_id"), lines.alias("_lines"))
    whole = F.array(F.struct(F.lit(True).alias("whole"), digest(F.col("_lines")).alias("digest")))
    single = F.transform("_lines", lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(line, 256).alias("digest")))
    units = rows.select("doc_id", F.explode(F.concat(whole, single)).alias("unit")).select("doc_id", "unit.*")
    found = units.join(known.select("digest", "license"), "digest", "left")
    notice = F.when(~F.col("whole"), F.col("license"))
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(notice)).alias("notices"),
        F.count(notice).alias("n_notices"),
    )
