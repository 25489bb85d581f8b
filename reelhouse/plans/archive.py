"""Archive of listed movies with every field the service ever sent.

The usual movie fields are typed columns. Any other field that a movie carries becomes a column of its own, of type
VARIANT, which holds every JSON value as it was. The table gains such a column when a crawl first brings the field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import json as J
from reelhouse.functions.names import field_column
from reelhouse.plans.catalog import MAX_PAGES, selected_genres
from reelhouse.plans.listing import latest_pages
from reelhouse.sinks.files import grow_table, write_partitions

KEYS = ["crawl_id", "genre_id", "page", "pos"]


def listed_entries(listing: DataFrame, genre_lists: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Every entry on the kept pages of the selected genres: typed fields, ``more_fields`` and ``others``.

    ``others`` maps the names of all further fields with a value to their values.
    """
    genres = F.broadcast(selected_genres(genre_lists).select("genre_id"))
    pages = latest_pages(listing.join(genres, "genre_id", "left_semi"), max_pages)
    entries = pages.select("crawl_id", "genre_id", "page", F.posexplode("results").alias("pos", "e"))
    usual = [n for n, _ in J.LISTED_FIELDS]
    fields = J.get(F.col("e"), "$", "map<string,variant>")
    others = F.map_filter(fields, lambda name, value: ~name.isin(usual) & value.isNotNull() & ~F.is_variant_null(value))
    return (entries.select("crawl_id", "genre_id", "page", F.col("pos").cast("int").alias("pos"),
                           *[J.get(F.col("e"), f"$.{n}", t).alias(n) for n, t in J.LISTED_FIELDS],
                           F.coalesce(others, F.create_map().cast("map<string,variant>")).alias("others"))
            .withColumn("more_fields", F.array_sort(F.map_keys("others"))))


def archive_listings(listing: DataFrame, genre_lists: DataFrame, table: str, path: str) -> DataFrame:
    """Add the listed movies of all crawls in ``listing`` to the archive and return it whole.

    The archive is the table ``table``, stored by crawl under ``path``. Crawls that it already holds are replaced by what
    ``listing`` has of them, others stay as they are, so crawls can be archived in one run or in several. If the write
    fails, the former rows remain.
    """
    entries = listed_entries(listing, genre_lists)
    # The names of the fields, not their values, decide on the table's columns.
    names = sorted(r[0] for r in entries.select(F.explode("more_fields")).distinct().collect())
    typed = [n for n, _ in J.LISTED_FIELDS]
    columns = {field_column(n, [*KEYS, *typed, "more_fields"]): F.element_at("others", n) for n in names}
    rows = entries.select(*KEYS, *typed, "more_fields", *[c.alias(n) for n, c in columns.items()])
    write_partitions(rows, path, ["crawl_id"])
    grow_table(listing.sparkSession, table, path, rows.schema, "crawl_id")
    return listing.sparkSession.table(table)
