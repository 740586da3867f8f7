"""Whiten embeddings: rotate them onto their principal components, each with unit variance.

The distinct vectors form a distributed matrix of row blocks, centred before anything is
multiplied.  The matrix times its own transpose is the scatter; only that small square
matrix reaches the driver, which finds its eigenvectors.  A second product with the
whitening matrix projects all rows.

Entries are rounded down to a grid first, so that counts, sums and deviations are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.common import lean
from enrichkit.session import stored

#: Steps of the grid in one unit.
STEPS = 256
#: Rows of a block; more where the driver would otherwise keep track of over ``MOST_BLOCKS``.
BLOCK_ROWS = 1_024
MOST_BLOCKS = 100_000
# Blocks that one task multiplies.
_TASK_BLOCKS = 32
_EXACT = "decimal(38,0)"


def on_grid(vector: Column, steps: int = STEPS) -> Column:
    """The entries of a vector as whole steps, rounded down; NULL if the vector or an entry is no finite number."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _multiply(left: BlockMatrix, right: BlockMatrix, parts: int) -> BlockMatrix:
    """The product, with the sums over the inner dimension spread over ``parts`` tasks for each block of it.

    The Python method leaves that number out, and one task would get all blocks of a tall matrix.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _numbered(vectors: DataFrame, rows: int) -> DataFrame:
    """Add ``block`` and ``place``: blocks of so many rows, numbered without gaps."""
    placed = stored(vectors.select("x", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")), "vectors")
    counts = placed.groupBy("part").agg(F.max("at").alias("last")).orderBy("part").collect()  # a row for each partition
    before = accumulate((row.last // rows + 1 for row in counts), initial=0)
    first = placed.sparkSession.createDataFrame([(row.part, n) for row, n in zip(counts, before)], "part int, first long")
    numbered = placed.join(F.broadcast(first), "part")
    return numbered.select("x", (F.col("first") + F.floor(F.col("at") / rows)).cast("int").alias("block"), (F.col("at") % rows).cast("int").alias("place"))


def _centred_blocks(numbered: DataFrame, mean: np.ndarray, rows: int) -> RDD:
    """Blocks of the centred matrix; places without a vector are zero, which adds nothing to any product."""

    def fill(block: pa.Table) -> pa.Table:
        values = np.zeros((rows, len(mean)))
        vectors = block["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(mean))
        values[block["place"].to_numpy()] = vectors - mean
        return pa.table({"block": block["block"].slice(0, 1), "matrix": pa.array([values.tobytes("F")], pa.binary())})

    blocks = numbered.groupBy("block").applyInArrow(fill, "block int, matrix binary")
    return blocks.rdd.map(lambda row: ((row.block, 0), DenseMatrix(rows, len(mean), np.frombuffer(row.matrix))))


def _whitening(scatter: np.ndarray, n: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The whitening matrix, a column for each component, and the variance that each explains, as a share.

    Components without variance have NaN.
    """
    values, vectors = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    values, vectors = values[::-1], vectors[:, ::-1]
    varies = values > max(values[0], 0) * len(values) * np.finfo(float).eps
    with np.errstate(divide="ignore", invalid="ignore"):
        matrix = np.where(varies, vectors / np.sqrt(values), np.nan)
        shares = np.where(varies, values / values[varies].sum(), np.nan)
    return matrix[:, :components], shares[:components]


def whiten(vectors: DataFrame, *, components: int = 4, steps: int = STEPS, block_rows: int = BLOCK_ROWS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their first principal components, scaled to unit variance.

    Returns for each vector and component ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors, on which all statistics rest), ``deviation``
    (squared distance from the mean, times ``n`` squared, exact), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far
    the covariance of the whitened vectors is from the identity, at most).

    Vectors that are NULL or hold an entry that is NULL or not finite are left out.
    Equal vectors count once and are returned as often as they occur.  A component
    without variance, as of a single vector, has NULL in the last three columns.  Vectors
    must have one length, else a ``ValueError`` is raised.  Other columns are ignored,
    and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("vec_id"), on_grid(F.col(vector_col), steps).alias("x")).where("size(x) > 0")
    id_type = rows.schema["vec_id"].dataType.simpleString()
    distinct = stored(rows.select("x").distinct(), "distinct")
    n, shortest, longest = distinct.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n:
        return spark.createDataFrame([], f"vec_id {id_type}, component int, n long, deviation {_EXACT}, whitened double, explained double, identity_error double")
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} entries")
    sums = [int(s) for s in distinct.agg(*(F.sum(F.col("x")[i].cast(_EXACT)) for i in range(longest))).first()]
    mean = np.array([s / n for s in sums])
    components = min(components, longest)

    block_rows = max(block_rows, math.ceil(n / MOST_BLOCKS))
    numbered = stored(_numbered(distinct, block_rows), "numbered")
    blocks = numbered.agg(F.max("block")).first()[0] + 1
    centred = BlockMatrix(_centred_blocks(numbered, mean, block_rows), block_rows, longest, blocks * block_rows, longest)
    scatter = _multiply(centred.transpose(), centred, math.ceil(blocks / _TASK_BLOCKS)).toLocalMatrix().toArray()
    matrix, shares = _whitening(scatter, n, components)

    factor = spark.sparkContext.parallelize([((0, 0), DenseMatrix(longest, components, matrix.ravel("F")))], 1)
    projected = _multiply(centred, BlockMatrix(factor, longest, components, longest, components), 1)
    by_block = projected.blocks.map(lambda block: (block[0][0], block[1].toArray().tolist()))
    points = spark.createDataFrame(by_block, "block int, points array<array<double>>").select("block", F.posexplode("points").alias("place", "point"))

    total = F.lit(n).cast(_EXACT)
    from_mean = F.zip_with("x", F.array(*(F.lit(s).cast(_EXACT) for s in sums)), lambda x, s: (total * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(from_mean, F.lit(0).cast(_EXACT), lambda sum_, d: (sum_ + d * d).cast(_EXACT))
    whitened = stored(numbered.join(points, ["block", "place"]).select("x", "point", deviation.alias("deviation")), "whitened")

    at = lambda i: F.nanvl(F.col("point")[i], F.lit(None))
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    covariance = whitened.agg(*(F.covar_pop(at(i), at(j)) for i, j in pairs)).first()
    errors = [abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs) if not np.isnan(shares[[i, j]]).any()]
    error = float(max(errors)) if errors else None

    explained = F.array(*(F.lit(None if np.isnan(s) else float(s)).cast("double") for s in shares))
    listed = F.posexplode(F.arrays_zip(F.col("point").alias("whitened"), explained.alias("explained"))).alias("at", "of")
    found = rows.join(whitened, "x").select("vec_id", "deviation", listed)
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.nanvl("of.whitened", F.lit(None)).alias("whitened"), "of.explained",
        F.when(F.col("of.explained").isNotNull(), F.lit(error)).cast("double").alias("identity_error"),
    )
