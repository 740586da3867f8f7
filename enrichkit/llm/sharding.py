"""Place documents on shards with a weighted hash tree of regions, racks and shards.

A document descends the tree: at each level every child draws a number from the
document's key and the child's name, stretched by the child's weight, and the
lowest draw wins.  A child's draw depends on nothing else, so a change of weight
moves documents only into or out of the subtree whose weight changed.  A shard
added as a region of its own therefore takes documents only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.session import stored


@dataclass(frozen=True)
class Shard:
    """A shard's place in the tree and the share of documents it should get."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def layout(shards: int, *, racks: int = 2, shards_per_rack: int = 4) -> list[Shard]:
    """Equal shards numbered from 0, rack by rack and region by region."""
    return [
        Shard(f"region{n // (racks * shards_per_rack)}", f"rack{n // shards_per_rack % racks}", n) for n in range(shards)
    ]


def with_own_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own."""
    number = 1 + max(s.number for s in tree)
    return [*tree, Shard(f"region-of-{number}", "rack0", number, weight)]


def _draw(key: Column, name: Column, weight: Column) -> Column:
    """An exponential draw of the given rate: the lowest of several falls on each by its weight."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, name), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(unit) / weight


def _level(shards: list[Shard], names: tuple[str, ...], prefix: str = "") -> list[Column]:
    """The children of a node as nested literals: name, weight and their own children."""
    if not names:
        return [
            F.struct(F.lit(f"{prefix}/{s.number}").alias("name"), F.lit(float(s.weight)).alias("weight"), F.lit(s.number).alias("number"))
            for s in shards
        ]
    children = []
    for name in dict.fromkeys(getattr(s, names[0]) for s in shards):
        below = [s for s in shards if getattr(s, names[0]) == name]
        path = f"{prefix}/{name}"
        children.append(F.struct(
            F.lit(path).alias("name"), F.lit(float(sum(s.weight for s in below))).alias("weight"),
            F.array(*_level(below, names[1:], path)).alias("children"),
        ))
    return children


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard that a key falls on; NULL only for a tree without weight."""
    if len({s.number for s in tree}) < len(tree):
        raise ValueError("each shard needs a number of its own")
    live = [s for s in tree if s.weight > 0]
    if not live:
        return F.lit(None).cast("int")

    def winner(children: Column) -> Column:
        draws = F.transform(children, lambda c: F.struct(_draw(key, c["name"], c["weight"]).alias("draw"), c.alias("child")))
        return F.array_min(draws)["child"]

    region = winner(F.array(*_level(live, ("region", "rack"))))
    return winner(winner(region["children"])["children"])["number"]


def assign_shards(docs: DataFrame, tree: list[Shard], *, grown: list[Shard] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", block_rows: int = 100_000) -> DataFrame:
    """Place all documents and number them within their shards.

    The id alone decides a document's shard; a document without one is placed by
    its text.  Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, 2 and so on in each shard) and
    ``grown_shard``, the place in the tree ``grown`` (NULL without one).

    A shard's slots are numbered in blocks of about ``block_rows`` rows and then
    shifted by the rows of the blocks before, so no task holds a whole shard.
    Repeated rows get slots of their own, a NULL text counts as empty, other
    columns are ignored, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(F.col(id_col))).alias("key"),
    )
    placed = stored(
        rows.select(
            "doc_id", "size", "text_crc32",
            shard_of(F.col("key"), tree).alias("shard"),
            (shard_of(F.col("key"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shards",
    )
    blocks = max(64, placed.count() // (len(tree) * block_rows))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    before = "sum(n) over (partition by shard order by block rows between unbounded preceding and 1 preceding)"
    offsets = placed.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.expr(f"coalesce({before}, 0)").alias("offset")
    )
    return (
        placed.withColumn("in_block", F.expr("row_number() over (partition by shard, block order by row)"))
        .join(offsets, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("in_block") - 1).alias("slot"), "grown_shard")
    )
