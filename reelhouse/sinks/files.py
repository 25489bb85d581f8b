"""Writers: partition-replacing Parquet writes, verified writes with retries, keyed merges.

All writers take their target path as an argument. Jobs that write pick a path under the
session's shared output folder (see ``reelhouse.session``), never a machine-local one.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.session import checkpoint_dir, shared_dir

logger = logging.getLogger(__name__)

Writer = Callable[[DataFrame, str, list[str]], None]


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Partitions absent from ``df`` are left untouched, and rewriting the same rows replaces them
    rather than appending, so a rerun after a stop yields the same files without duplicates.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read what a write left at ``path``; an empty frame shaped like ``like`` when it wrote no rows.

    A partitioned write of an empty frame creates no data files, so there is nothing to read.
    """
    df = read_if_exists(spark, path)
    if df is None:
        return spark.createDataFrame([], like.schema)
    return df


KEY_BUCKET, BUCKETS = "key_bucket", "key_buckets"


def key_bucket(keys: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def merge_by_key(updates: DataFrame, path: str, keys: list[str], buckets: int = 64,
                 resolve: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """MERGE ``updates`` into the Parquet table at ``path``: matched keys replaced, new keys added.

    ``resolve`` decides instead what stays of matched keys: it takes the rows of the table and of the
    updates together and returns one row per key.

    The table is partitioned by a hash bucket of the key. A merge reads and rewrites only the
    buckets its updates touch (the touched bucket numbers, at most ``buckets`` of them, select
    partitions to read), so a small update does not rewrite the whole table. The number of buckets
    is stored with the rows; ``buckets`` counts only for a new table. The merged buckets
    are checkpointed (in the cluster's shared checkpoint folder) before they replace their
    partitions, because Spark cannot overwrite files the same plan still reads. Returns the
    table without the bucket columns.
    """
    spark = updates.sparkSession
    current = read_if_exists(spark, path)
    if current is not None:
        buckets = current.select(BUCKETS).first()[0]
    placed = {KEY_BUCKET: key_bucket(keys, buckets), BUCKETS: F.lit(buckets)}
    if current is None:
        merged = updates.withColumns(placed)
    else:
        checkpoint_dir(spark)
        touched = [r[0] for r in updates.select(placed[KEY_BUCKET]).distinct().collect()]
        existing = current.where(F.col(KEY_BUCKET).isin(touched)).drop(KEY_BUCKET, BUCKETS)
        if resolve:
            merged = resolve(existing.unionByName(updates))
        else:
            merged = existing.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
        merged = merged.withColumns(placed).checkpoint()
    # Few files per bucket; a bucket too large for one task is split.
    write_partitions(merged.hint("rebalance", F.col(KEY_BUCKET)), path, [KEY_BUCKET])
    return spark.read.parquet(path).drop(KEY_BUCKET, BUCKETS)


def overwrite_table(df: DataFrame, name: str, tables_dir: str | None = None, allow_empty: bool = True) -> int:
    """Replace the rows and columns of table ``name`` in the session catalog; returns its number of rows.

    The rows are written to a new folder under ``tables_dir`` (by default the session's shared one), and then
    the table is pointed at it. Until then, and if the write fails, the table keeps its former rows. Their folder
    stays, so that running readers can finish.
    Without ``allow_empty``, a frame without rows raises ``LookupError`` and changes nothing.
    """
    spark = df.sparkSession
    folder = f"{(tables_dir or shared_dir(spark) + '/tables').rstrip('/')}/{name}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    rows = spark.read.schema(df.schema).parquet(folder).count()
    if not rows and not allow_empty:
        raise LookupError(f"no rows for table {name}")
    point_table(spark, name, folder, df.schema)
    return rows


def point_table(spark: SparkSession, name: str, folder: str, schema: StructType) -> None:
    """Let the table ``name`` read the Parquet files in ``folder``; it is created if it doesn't exist."""
    columns = [(f.name, f.dataType) for f in schema]
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema] == columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{escaped(folder)}'")
        spark.catalog.refreshTable(name)
        return
    # Columns can't be exchanged in place. The new table is complete before the old one's entry goes.
    spark.catalog.createTable(f"{name}__next", path=folder, source="parquet", schema=schema)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            spark.sql(f"DROP TABLE {name}__next")
            raise ValueError(f"{name} has other columns, and dropping a managed table would delete its files")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {name}__next RENAME TO {name}")


def grow_table(spark: SparkSession, name: str, path: str, schema: StructType, partition_col: str) -> None:
    """Let the table ``name`` read the partitions under ``path``, with new columns where ``schema`` has more than it.

    Older rows have nulls in new columns. A table of that name at another place is defined anew.
    """
    columns = {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in schema}
    if spark.catalog.tableExists(name):
        place = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}["Location"]
        if place.rstrip("/").removeprefix("file:").lstrip("/") == path.rstrip("/").removeprefix("file:").lstrip("/"):
            known = spark.table(name).columns
            new = [text for column, text in columns.items() if column not in known]
            if new:
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")
        else:
            spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({', '.join(columns.values())}) USING parquet PARTITIONED BY ({partition_col}) LOCATION '{escaped(path)}'")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def escaped(text: str) -> str:
    """Text for use between single quotes in SQL."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def default_writer(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    write_partitions(df, path, partition_cols)


def verified_partition_write(df: DataFrame, path: str, partition_col: str, attempts: int = 3,
                             pause_seconds: float = 3.0, writer: Writer = default_writer) -> DataFrame:
    """Write ``df`` partitioned by ``partition_col`` and verify each partition by reading it back.

    An attempt counts for a partition only if the write raised nothing and the rows read back are
    as many as expected; other partitions are written again, up to ``attempts`` in all, with a pause after each
    failed attempt. Failures never raise: the report says ``ok`` or ``failed`` per partition, with
    ``written_rows`` null for a failed one, and ``errors`` holds what went wrong in every failed
    attempt. Errors are logged too. Only the small per-partition counts reach the driver.
    """
    spark = df.sparkSession
    expected = {r[0]: r[1] for r in df.groupBy(partition_col).count().collect()}
    made, written = dict.fromkeys(expected, 0), dict.fromkeys(expected)
    errors: dict = {p: [] for p in expected}
    pending = sorted(expected, key=lambda p: (p is None, p))
    for attempt in range(1, attempts + 1):
        if not pending:
            break
        counts, error = {}, None
        own = F.col(partition_col).isin([p for p in pending if p is not None])
        own = own | F.col(partition_col).isNull() if None in pending else own
        try:
            writer(df.where(own), path, [partition_col])
            # Read by the written schema, as Spark would take a partition named 1984 for a number.
            back = spark.read.schema(df.schema).parquet(path).where(own)
            counts = {r[0]: r[1] for r in back.groupBy(partition_col).count().collect()}
        except Exception as err:  # a failed write is retried and reported, never raised
            error = str(err) or type(err).__name__
        for p in pending:
            made[p] = attempt
            if error is None and counts.get(p) == expected[p]:
                written[p] = counts[p]
            else:
                errors[p].append(error or f"wrote {expected[p]} rows, read back {counts.get(p, 0)}")
                logger.warning("attempt %d to write %s=%s failed: %s", attempt, partition_col, p, errors[p][-1])
        pending = [p for p in pending if written[p] is None]
        if pending and attempt < attempts:
            time.sleep(pause_seconds)
    rows = [(p, int(expected[p]), written[p], made[p], "failed" if written[p] is None else "ok", errors[p]) for p in expected]
    return spark.createDataFrame(rows, f"{partition_col} string, expected_rows bigint, written_rows bigint, "
                                       "attempts int, status string, errors array<string>")
