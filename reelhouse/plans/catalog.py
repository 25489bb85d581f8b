"""Genre catalog: the current catalog, names derived from it, request plans and catalog history.

The catalog service answers with ``{"genres": [{"id", "name"}, ...]}``; list order is catalog
order and only the first ten genres feed the later stages. Failed, empty, truncated and older
responses are kept in the raw table; the current catalog is the newest good one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import json as J
from reelhouse.functions import names
from reelhouse.operators.latest import pick_one

SELECTED_GENRES = 10
MAX_PAGES = 6
SORT_BY = "popularity.desc"

_GENRES_TYPE = "array<struct<id: bigint, name: string>>"


def parsed_responses(genre_lists: DataFrame) -> DataFrame:
    """Catalog responses with ``genres`` parsed; ``good`` marks usable ones."""
    v = J.parse("body")
    genres = J.get(v, "$.genres", _GENRES_TYPE)
    return (genre_lists
            .select("response_id", "fetched_at", "language", "http_status", genres.alias("genres"))
            .withColumn("good", (F.col("http_status") == 200) & (F.size("genres") > 0)))


def current_catalog(genre_lists: DataFrame) -> DataFrame:
    """The newest good response (ties: larger response_id), one row per genre with its position."""
    good = parsed_responses(genre_lists).where("good")
    latest = good.agg(F.max_by("genres", F.struct("fetched_at", "response_id")).alias("genres"))
    return (latest.select(F.posexplode("genres").alias("genre_pos", "g"))
            .select(F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name"),
                    F.col("genre_pos").cast("int").alias("genre_pos")))


def genre_catalog(genre_lists: DataFrame, selected: int = SELECTED_GENRES) -> DataFrame:
    cat = current_catalog(genre_lists)
    return cat.select("genre_id", "genre_name", names.genre_slug("genre_name").alias("genre_slug"),
                      "genre_pos", (F.col("genre_pos") < selected).alias("selected"))


def selected_genres(genre_lists: DataFrame, selected: int = SELECTED_GENRES) -> DataFrame:
    """The first ``selected`` genres of the current catalog with their slugs."""
    return genre_catalog(genre_lists, selected).where("selected").drop("selected")


def dataset_names(genre_lists: DataFrame) -> DataFrame:
    slug = names.genre_slug("genre_name")
    return (current_catalog(genre_lists)
            .select("genre_id", slug.alias("slug"))
            .select("genre_id", "slug", names.file_name(F.col("slug")).alias("file_name"),
                    names.table_name(F.col("slug")).alias("table_name"),
                    names.prediction_table(F.col("slug")).alias("prediction_table")))


def genre_request_plan(genre_lists: DataFrame, max_pages: int = MAX_PAGES, sort_by: str = SORT_BY) -> DataFrame:
    """Listing requests of one crawl: pages 1..max_pages of each selected genre.

    Requests carry no access key; the fetcher adds credentials when it sends them.
    """
    return (selected_genres(genre_lists)
            .select("genre_id", "genre_slug",
                    F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page"))
            .withColumn("sort_by", F.lit(sort_by)))


def catalog_changes(genre_lists: DataFrame, language: str = "en-US") -> DataFrame:
    """Genre additions, removals, renames and moves between successive good responses."""
    good = parsed_responses(genre_lists).where(F.col("good") & (F.col("language") == language))
    # Only ids and times are numbered in one window; the genres are joined to the numbers.
    w = Window.orderBy("fetched_at", "response_id")
    seq = good.select("response_id", "fetched_at").distinct().select("response_id", F.row_number().over(w).alias("seq"))
    entries = good.select("response_id", F.posexplode("genres").alias("pos", "g")).select(
        "response_id", F.col("g.id").alias("genre_id"), F.col("g.name").alias("name"),
        F.col("pos").cast("int").alias("pos"))
    # A genre listed twice in one response keeps its first position.
    entries = pick_one(entries, ["response_id", "genre_id"], [("pos", "asc")], ["name", "pos"]).join(seq, "response_id")
    pairs = seq.select(F.col("response_id").alias("new_id"), F.col("seq").alias("new_seq")).join(
        seq.select(F.col("response_id").alias("old_id"), (F.col("seq") + 1).alias("new_seq")), "new_seq")
    new = entries.select(F.col("seq").alias("new_seq"), "genre_id", F.col("name").alias("new_name"),
                         F.col("pos").alias("new_pos"))
    old = entries.select((F.col("seq") + 1).alias("new_seq"), "genre_id", F.col("name").alias("old_name"),
                         F.col("pos").alias("old_pos"))
    both = (new.join(old, ["new_seq", "genre_id"], "full")
            .join(pairs, "new_seq"))
    change = F.explode(F.array_compact(F.array(
        F.when(F.col("old_pos").isNull(), F.lit("added")),
        F.when(F.col("new_pos").isNull(), F.lit("removed")),
        F.when(F.col("old_pos").isNotNull() & F.col("new_pos").isNotNull()
               & ~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed")),
        F.when(F.col("old_pos").isNotNull() & F.col("new_pos").isNotNull()
               & (F.col("old_pos") != F.col("new_pos")), F.lit("moved")),
    )))
    return both.select(F.col("new_id").alias("response_id"), "genre_id", change.alias("change"),
                       "old_name", "new_name", "old_pos", "new_pos")
