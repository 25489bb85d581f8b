"""A keyed upsert table kept as a log of micro-batch epochs, merged on read, with snapshots.

Each micro-batch writes its changed rows to ``<root>/log/epoch=<n>`` with overwrite, so replaying
an epoch after a restart rewrites the same folder instead of appending twice. The current table
keeps, for each key, the rows of the newest epoch that wrote that key. Every few epochs the
current table is folded into ``<root>/snapshot/epoch=<n>``; readers then start from the newest
snapshot and read only later log epochs, so reads do not grow with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sinks.files import read_if_exists

EPOCH = "epoch"


def write_epoch(df: DataFrame, root: str, epoch: int, partition_cols: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(f"{root.rstrip('/')}/log/{EPOCH}={epoch}")


def _newest_snapshot(spark: SparkSession, root: str, before: int | None) -> tuple[DataFrame | None, int]:
    snapshots = read_if_exists(spark, f"{root.rstrip('/')}/snapshot")
    if snapshots is None:
        return None, -1
    if before is not None:
        snapshots = snapshots.where(F.col(EPOCH) < before)
    newest = snapshots.agg(F.max(EPOCH)).first()[0]
    if newest is None:
        return None, -1
    return snapshots.where(F.col(EPOCH) == newest), newest


def read_current(spark: SparkSession, root: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """Rows of the newest epoch per key (all rows that epoch wrote for the key).

    With ``upto``, only log epochs up to it and snapshots taken before it are considered.
    """
    base, since = _newest_snapshot(spark, root, upto)
    log = spark.read.parquet(f"{root.rstrip('/')}/log").where(F.col(EPOCH) > since)
    if upto is not None:
        log = log.where(F.col(EPOCH) <= upto)
    if base is not None:
        log = base.unionByName(log.select(*base.columns))
    newest = log.groupBy(*keys).agg(F.max(EPOCH).alias(EPOCH))
    return log.join(newest, [*keys, EPOCH], "left_semi").drop(EPOCH)


def compact(spark: SparkSession, root: str, keys: list[str], epoch: int) -> None:
    """Fold the table as of ``epoch`` into a snapshot at that epoch.

    The snapshot is computed from earlier snapshots and log epochs up to ``epoch`` only, so a
    replayed epoch writes the same snapshot again.
    """
    current = read_current(spark, root, keys, upto=epoch)
    current.write.mode("overwrite").parquet(f"{root.rstrip('/')}/snapshot/{EPOCH}={epoch}")
