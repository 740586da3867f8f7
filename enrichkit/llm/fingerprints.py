"""Fingerprints of documents from closed syncmers over their words.

A window of five words has four pairs of neighbours.  The window is an anchor when
the pair with the least hash lies at one of its edges.  That depends on the window
alone, so an edit disturbs only the anchors around it, and equal passages keep
equal anchors in equal order wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.common import words_of

WINDOW_WORDS = 5
# Documents that one task compares with their successors, and the most groups that the ids are cut into.
GROUP_ROWS = 250
MOST_GROUPS = 50_000


def with_anchors(rows: DataFrame, text: str, anchors: str) -> DataFrame:
    """Add the anchors of a text column: hashes of the chosen windows, in order.

    A text in which no window is chosen, as in any of fewer than five words, has one
    anchor for all of its words, and a text without words has none.  Case and white space make no difference.
    """
    words, pairs, several = f"_{anchors}_words", f"_{anchors}_pairs", f"_{anchors}_several"
    rows = rows.withColumn(words, words_of(F.lower(text)))
    rows = rows.withColumn(pairs, F.transform(words, lambda word, at: F.xxhash64(word, F.get(words, at + 1))))
    last = WINDOW_WORDS - 2

    def anchor(pair: Column, at: Column) -> Column:
        inner = F.least(*(F.get(pairs, at + i) for i in range(1, last)))
        chosen = (at + last < F.size(pairs) - 1) & (F.least(pair, F.get(pairs, at + last)) <= inner)
        return F.when(chosen, F.hash(pair, *(F.get(pairs, at + i) for i in range(2, last + 1))))

    rows = rows.withColumn(several, F.array_compact(F.transform(pairs, anchor)))
    few = F.when(F.size(words) > 0, F.array(F.hash(F.array_join(words, " ")))).otherwise(F.array().cast("array<int>"))
    return rows.withColumn(anchors, F.when(F.size(several) > 0, F.col(several)).otherwise(few)).drop(words, pairs, several)


def fingerprint(anchors: Column) -> Column:
    """Anchors as text: hexadecimal hashes in order, joined by commas."""
    return F.array_join(F.transform(anchors, lambda a: F.hex(F.shiftrightunsigned(F.shiftleft(a.cast("long"), 32), 32))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors as a share of all distinct anchors of both; 1 when neither has any."""
    shared = F.size(F.array_intersect(a, b))
    every = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)) - shared
    return F.when(every == 0, F.lit(1.0)).otherwise(shared / every)


def _long_array(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def grouped_with_successor(docs: DataFrame, id_col: str) -> DataFrame:
    """Cut the rows into groups of neighbouring ids, each closed by the row that follows it.

    Adds ``_group`` and ``_closing``, which is true for the copy of a group's first
    row that closes the group before; the first row of all closes the last group.
    Groups are cut at ids taken from the data (at most :data:`MOST_GROUPS`), so each
    row finds its group without a sort of the whole table.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("id")).where("id is not null")
    groups = max(1, min(MOST_GROUPS, ids.count() // GROUP_ROWS))
    shares = [i / groups for i in range(1, groups)]
    cuts = F.percentile_approx("id", shares, 20 * groups) if shares else F.array(F.min("id"))
    least, found = ids.agg(F.min("id"), cuts).first()
    cuts = sorted({least or 0, *(found or [])} - {None})
    # Two short searches find the last cut at or below an id: among every width-th cut, then among those after it.
    width = max(1, int(len(cuts) ** 0.5))
    parts = [cuts[i : i + width] for i in range(0, len(cuts), width)]
    below = lambda values: F.size(F.filter(values, lambda cut: cut <= F.col("_id")))
    rows = docs.withColumn("_id", F.col(id_col).cast("long"))
    rows = rows.withColumn("_part", below(_long_array([p[0] for p in parts])))
    inner = F.split(F.element_at(F.split(F.lit(";".join(",".join(map(str, p)) for p in parts)), ";"), F.greatest("_part", F.lit(1))), ",")
    rows = rows.withColumn("_cuts", inner.cast("array<bigint>")).withColumn("_at", below(F.col("_cuts")))
    group = (F.col("_part") - 1) * width + F.col("_at") - 1
    first = F.element_at("_cuts", F.greatest("_at", F.lit(1))) == F.col("_id")
    own = F.struct(group.alias("group"), F.lit(False).alias("closing"))
    closing = F.struct(F.pmod(group - 1, F.lit(len(cuts))).alias("group"), F.lit(True).alias("closing"))
    # Rows without an id follow nothing; they are spread by their place in the input.
    alone = F.struct((-1 - F.spark_partition_id()).alias("group"), F.lit(False).alias("closing"))
    places = F.when(F.col("_id").isNull(), F.array(alone)).when(first, F.array(own, closing)).otherwise(F.array(own))
    return (
        rows.withColumn("_place", F.explode(places))
        .withColumns({"_group": F.col("_place.group"), "_closing": F.col("_place.closing")})
        .drop("_part", "_cuts", "_at", "_place")
    )


def compare_with_edited(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text, an edited copy of it, and compare it with its successor.

    The edited copy has its last quarter replaced by as much of the beginning of the
    document with the next higher id (the first document follows the last).  Returns
    ``doc_id``, ``text``, ``edited_text``, their anchors (``anchors``,
    ``edited_anchors``), and the likeness of the text's anchors to those of the
    edited copy (``near_edited``) and of the successor (``near_next``).

    Ids must be integers.  Of rows with equal ids each follows another in the order
    of their texts; a row without an id has no successor, so nothing replaces its last
    quarter and ``near_next`` is NULL.  A NULL text counts as empty, other columns are
    ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_anchors(grouped_with_successor(rows, "doc_id"), "text", "anchors")
    following = "over (partition by _group order by _closing, _id, text)"
    rows = rows.withColumns({
        "_next_text": F.expr(f"if(_id is null, null, lead(text) {following})"),
        "_next_anchors": F.expr(f"if(_id is null, null, lead(anchors) {following})"),
    }).where("not _closing")
    replaced = "int(length(text) / 4)"
    edited = F.expr(f"concat(left(text, length(text) - {replaced}), left(coalesce(_next_text, ''), {replaced}))")
    rows = with_anchors(rows.withColumn("edited_text", edited), "edited_text", "edited_anchors")
    return rows.select(
        "doc_id", "text", "edited_text", "anchors", "edited_anchors",
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        F.when(F.col("_next_anchors").isNotNull(), likeness(F.col("anchors"), F.col("_next_anchors"))).alias("near_next"),
    )
