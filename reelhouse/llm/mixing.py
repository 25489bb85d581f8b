"""Interleave sources so that every prefix of the order follows target weights.

Rows are dealt in blocks. With weight w, block k of a source is released at time k / w and due at (k + 1) / w, where the
weights sum to one and each slot takes one block and one unit of time. Filling every slot with the released block that is
due first keeps each source less than one block away from its share. When a source runs out, time passes faster, so
that the others share its slots by their weights.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REST = "(rest)"
MOST_BLOCKS = 1_000_000


def schedule(weights: Mapping[str, float], blocks: Mapping[str, int]) -> pd.DataFrame:
    """The ``lane`` and ``block`` of every slot, by the earliest deadline among released blocks.

    Times are multiples of the unit 1 / (sum of weights), and a block's are computed from its number, so errors
    don't add up. Equal deadlines go by the lane's name.
    """
    lanes = sorted(k for k, n in blocks.items() if n)
    share = np.array([weights[k] for k in lanes], float)
    share, left = (share / share.sum()).tolist() if lanes else [], [blocks[k] for k in lanes]
    waiting = [(0.0, i, 0) for i in range(len(lanes))]
    ready: list[tuple[float, int, int]] = []
    now, active, step, order = 0.0, 1.0, 1.0, []
    while waiting or ready:
        # A block that is released within this slot may already take it.
        while waiting and waiting[0][0] < now + step * (1 - 1e-9):
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, ((k + 1) / share[i], i, k))
        if not ready:  # rounding alone leaves a slot free: go on with the next release
            now = waiting[0][0]
            continue
        _, i, k = heapq.heappop(ready)
        order.append((i, k))
        now += step
        if k + 1 < left[i]:
            heapq.heappush(waiting, ((k + 1) / share[i], i, k + 1))
        else:
            active -= share[i]
            step = 1 / active if active > 1e-12 else step
    lane, block = np.array(order, np.int64).reshape(-1, 2).T
    return pd.DataFrame({"lane": np.array(lanes, object)[lane] if len(lane) else [], "block": block, "slot": np.arange(len(order))})


def tempered_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> dict[str, float]:
    """Weights that grow as the ``power`` of each source's rows, so that small sources gain."""
    counts = docs.groupBy(F.col(source_col).cast("string").alias("lane")).agg(F.count("*").alias("n")).where("lane is not null")
    return {r["lane"]: float(r["n"]) ** power for r in counts.collect()}


def mix_sources(docs: DataFrame, weights: Mapping[str, float], id_col: str = "doc_id", source_col: str = "source",
                block_rows: int = 8, rest_weight: float | None = None, seed: int = 17, carry: Sequence[str] = ()) -> DataFrame:
    """Give every row of ``docs`` its place in an order that follows ``weights``.

    Returns ``id_col``, ``source_col``, ``lane``, ``block`` (number of the row's block within its
    lane), ``slot`` (of the block in the whole order), ``position`` (sorting by it gives the order; it may skip
    numbers where a last block is short) and ``target_share``. No row is dropped or repeated: when a source runs out, the others go on by their
    weights. Sources without a weight, null ones included, share the lane ``(rest)``, whose weight is
    ``rest_weight``, or the smallest one given. Within a source, rows come in a fixed random
    order. An empty table gives an empty result. Rows that are equal in id and source may swap places.
    The columns in ``carry`` come along with their rows, so that ids may be null or repeated.

    Blocks have ``block_rows`` rows, and more where there would be over ``MOST_BLOCKS`` of them. The driver holds a few numbers
    for every block and source.
    """
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    spark = docs.sparkSession
    weights = dict(weights) | {REST: rest_weight or min(weights.values(), default=1.0)}
    source = F.col(source_col).cast("string")
    named = spark.createDataFrame(pd.DataFrame({"named": list(weights)}, dtype=object), "named string")
    carried = {f"carried_{i}": c for i, c in enumerate(carry)}
    everything = F.xxhash64(F.lit(seed), F.col(id_col), source, *[F.col(c) for c in carry])
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), source.alias("name"), everything.alias("shuffled"),
                       *[F.col(c).alias(own) for own, c in carried.items()])
    # There are as many names as weights, which the driver holds anyway.
    rows = rows.join(F.broadcast(named), F.col("name") == F.col("named"), "left").withColumn("lane", F.coalesce("named", F.lit(REST))).drop("name", "named")
    # Rows are numbered within buckets of their lane, so that no task holds a whole source.
    total = docs.count()
    block_rows = max(block_rows, -(-total // MOST_BLOCKS))
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // 50_000)
    rows = rows.withColumn("bucket", F.pmod("shuffled", F.lit(buckets)))
    sizes = rows.groupBy("lane", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("lane").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("lane", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    blocks = {r["lane"]: -(-r["n"] // block_rows) for r in sizes.groupBy("lane").agg(F.sum("n").alias("n")).collect()}
    slots = schedule(weights, blocks)
    slots["target_share"] = slots["lane"].map(weights).astype(float) / sum(weights[k] for k in blocks) if blocks else 0.0
    slots = spark.createDataFrame(slots, "lane string, block long, slot long, target_share double")
    place = F.row_number().over(Window.partitionBy("lane", "bucket").orderBy("shuffled", "id", *carried)) - 1
    numbered = (rows.withColumn("place", place).join(offsets, ["lane", "bucket"])
                    .withColumn("place", F.col("place") + F.col("offset"))
                    .withColumn("block", F.floor(F.col("place") / block_rows)))
    # There are at most MOST_BLOCKS slots, and one more for each lane's last block.
    return numbered.join(F.broadcast(slots), ["lane", "block"]).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "lane", "block", "slot",
        (F.col("slot") * block_rows + F.col("place") % block_rows).alias("position"), "target_share", *[F.col(own).alias(c) for own, c in carried.items()])
