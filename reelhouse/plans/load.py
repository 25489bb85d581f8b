"""Warehouse load: manifest-driven table loads and verified per-genre file writes.

A manifest lists (entry_pos, file_name, table_name) in load order. A listed file's content is
what landed under that name in its newest landing batch, copies once. Loading copies the rows
and columns unchanged into the named table; a file that never landed fails its entry without
stopping the others, and a table named twice ends with the later entry's file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.names import catalog_name, slug_of_file
from reelhouse.operators.latest import pick_one
from reelhouse.plans.movies import file_contents
from reelhouse.sinks.files import overwrite_table, verified_partition_write

LOADED_COLUMNS = ["source_file", "batch_id", "row_pos", "id", "title", "release_date", "popularity",
                  "vote_count", "vote_average", "genre_ids"]


def loaded_genre_tables(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Content of every table after the load, computed declaratively from manifest and files.

    Per table, the entry with the largest entry_pos whose file landed wins; the manifest is a
    short list.
    """
    contents = file_contents(landed)
    landed_files = contents.select("source_file").distinct()
    ok = manifest.join(landed_files, manifest["file_name"] == landed_files["source_file"], "inner")
    winners = pick_one(ok.select("table_name", "entry_pos", "file_name"), ["table_name"], [("entry_pos", "desc")],
                       ["file_name"])
    return (contents.join(winners, contents["source_file"] == winners["file_name"])
            .select("table_name", *LOADED_COLUMNS))


def manifest_load(manifest: DataFrame, landed: DataFrame, tables_dir: str) -> DataFrame:
    """Load each manifest entry's file into the table it names, in entry order.

    A table's files lie under ``tables_dir``. The catalog holds it as ``catalog_table``, which differs from the name in
    the manifest only if that has characters no catalog takes. A failed entry leaves the table's former rows. Each entry reads
    and writes its own file only. Returns one report row per entry with the row count, status and whole error text.
    """
    spark = manifest.sparkSession
    report = []
    for e in manifest.orderBy("entry_pos").collect():
        content = file_contents(landed.where(F.col("source_file") == e.file_name)).select(*landed.columns)
        table = catalog_name(e.table_name)
        try:
            rows, error = overwrite_table(content, table, tables_dir, allow_empty=False), None
        except LookupError:
            rows, error = None, f"file not found: {e.file_name!r}"
        except Exception as err:  # one failed entry is reported and the load goes on
            rows, error = None, str(err)
        report.append((e.entry_pos, e.file_name, e.table_name, rows, "failed" if error else "ok", table, error))
    return spark.createDataFrame(report, "entry_pos int, file_name string, table_name string, rows bigint, status string, "
                                         "catalog_table string, error string")


def genre_file_contents(landed: DataFrame) -> DataFrame:
    """Current content of every genre file with its genre slug (from the file name)."""
    contents = file_contents(landed)
    return contents.withColumn("genre_slug", slug_of_file("source_file"))


def verified_genre_write(landed: DataFrame, path: str, attempts: int = 3, pause_seconds: float = 3.0,
                         writer=None) -> DataFrame:
    kwargs = {"writer": writer} if writer else {}
    return verified_partition_write(genre_file_contents(landed), path, "genre_slug", attempts, pause_seconds,
                                    **kwargs)
