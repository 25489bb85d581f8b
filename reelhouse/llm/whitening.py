"""Whiten vectors: project them on their principal components, each scaled to variance one.

Centred rows form a distributed block matrix. Its transpose times itself gives the scatter matrix, which is as small
as a vector is long and is taken apart on the driver. Multiplying the blocks by the whitening matrix projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.vector_codes import usable
from reelhouse.session import new_run_dir

SCALE, OFFSET = 64, 1_000_000
LARGEST = float(1 << 40)
PLACE_BITS = 33  # monotonically_increasing_id() holds the partition above these bits
BLOCKS_PER_TASK = 16
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _number_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows and read them back with an ``index`` from 0 without gaps."""
    rows.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("place", PLACE_BITS))
    # One row for each task that wrote.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    return placed.join(F.broadcast(offsets), "part").withColumn("index", F.col("offset") + within).drop("part", "place", "offset")


def _product(a: BlockMatrix, b: BlockMatrix) -> np.ndarray:
    """``a`` times ``b`` as a local matrix, where ``a`` is wide and ``b`` is tall.

    The rows of ``b`` are dealt out to many tasks, whose products are summed. Only the method of the JVM class takes the
    number of tasks; without it, one task would get both matrices whole.
    """
    tasks = -(-b.numRows() // (b.rowsPerBlock * BLOCKS_PER_TASK))
    product = a._java_matrix_wrapper.call("multiply", b._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, a.rowsPerBlock, b.colsPerBlock).toLocalMatrix().toArray()


def _centred(x: Column, sums: list[int], n: int) -> Column:
    """Each component's distance from the mean, as whole parts and n-th parts, so that no digit is lost."""
    means = F.array(*[F.struct(F.lit(s // n).cast("long").alias("whole"), F.lit(s % n).cast("long").alias("rest")) for s in sums])
    return F.zip_with(x, means, lambda v, m: F.struct((v - m["whole"]).alias("whole"), m["rest"].alias("rest")))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32,
           rows_per_block: int = 1024) -> DataFrame:
    """One row per vector and component: its coordinate there, in units of the component's standard deviation.

    Components x of the vectors become floor(64 * x) + 1,000,000. Returns ``id_col``, ``component`` (from 1, by falling
    variance), ``n`` (vectors used), ``deviation`` (sum of squares of n times the distance from the mean; null where a long can't
    hold it), ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (how far the results' covariance is
    from the identity at most). Rows whose vector is null, empty, has a null or non-finite component, or is not as long as the
    longest are left out. There are fewer components where the vectors span fewer dimensions, and none if all are equal.
    Repeated rows and ids count one by one. Components beyond 2**40 count as 2**40.

    The driver holds a matrix as wide as a vector is long, and the numbers of all blocks.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "whitening")
    integer = lambda v: F.floor(F.greatest(F.least(v.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * SCALE).cast("long") + OFFSET
    rows = vectors.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), F.transform(vector_col, integer).alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0]
    nothing = spark.createDataFrame([], RESULT)
    empty = vectors.select(id_col).where("false").join(nothing)
    if width is None:
        return empty
    rows = _number_rows(rows.where(F.size("x") == width), f"{path}/rows")
    totals = rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s"), F.count("*").alias("n")).orderBy("at").collect()
    n, sums = totals[0]["n"], [r["s"] for r in totals]

    parts = rows.select("index", "id", _centred(F.col("x"), sums, n).alias("parts"))
    centred = parts.select("index", array_to_vector(F.transform("parts", lambda p: p["whole"] - p["rest"] / F.lit(float(n)))).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, width).toBlockMatrix(rows_per_block, width)
    covariance = _product(matrix.transpose(), matrix) / n
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    kept = variance > np.trace(covariance) * width * np.finfo(float).eps
    if not kept.any():
        return empty
    variance, axes = variance[kept], axes[:, kept]
    scaled = Matrices.dense(width, len(variance), (axes / np.sqrt(variance)).ravel(order="F"))
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), scaled)], 1), width, len(variance)))
    error = float(np.abs(_product(projected.transpose(), projected) / n - np.eye(len(variance))).max())
    whitened = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)

    term = lambda p, kind: p["whole"].cast(kind) * F.lit(n).cast(kind) - p["rest"].cast(kind)
    squares = lambda kind: F.aggregate("parts", F.lit(0).cast(kind), lambda total, p: total + term(p, kind) * term(p, kind))
    deviation = F.when(squares("double") < 9.2e18, squares("long"))
    explained = F.array(*[F.lit(float(v)) for v in variance / np.trace(covariance)])
    return (parts.select("index", "id", deviation.alias("deviation"))
                 .join(whitened.select("index", vector_to_array("vector").alias("values")), "index")
                 .select(F.col("id").alias(id_col), "deviation", F.posexplode("values").alias("at", "whitened"))
                 .select(id_col, (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
