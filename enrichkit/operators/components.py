"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.session import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """The least id connected to each linked id, from links (``a``, ``b``): returns ``id``, ``root``.

    Ids may be of any type with an order, structs included.  Every id takes the least
    root among its neighbours, and then the root of that root, until nothing changes;
    the number of passes grows with the logarithm of the longest chain.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = stored(both.where("a <> b"), "links")
    step = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("root")), "roots")
    while True:
        roots = step.select("id", "root")
        around = both.join(roots.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        lower = roots.join(around, "id").select("id", "root", F.least("root", "near").alias("next"))
        jumped = lower.join(roots.select(F.col("id").alias("next"), F.col("root").alias("beyond")), "next", "left")
        following = stored(jumped.select("id", F.col("root").alias("old"), F.least("next", "beyond").alias("root")), "roots")
        discard(step)
        step = following
        if step.where("root <> old").isEmpty():
            discard(both)
            return step.select("id", "root")
