"""Listing responses: paging, ingest of movie rows, quarantine and crawl monitoring.

``listing_pages`` logs one row per listing request of a crawl: pages of a genre are requested in
order and paging stops at the first failed or empty page. A page is *good* when the request
returned 200 and the body is a JSON object with a non-empty ``results`` array; the pages kept
for a (crawl, genre) are the longest run 1..k of good pages, with k at most ``max_pages``.

No step gathers a (crawl, genre) into one task. Bodies are parsed where they are read, and the
newest request of each page is chosen over small flag rows by an aggregation that combines
repeated log lines and re-requests on the map side. The kept prefix follows from fixed-size
aggregates per (crawl, genre) (pages 1..j are all good exactly when j of the good pages lie in
1..j). Spark broadcasts that one-row-per-key summary while it is small, and then only requests of
kept pages are shuffled with their bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import json as J
from reelhouse.functions.json import MOVIE_FIELDS, MOVIE_REPORT_FIELDS
from reelhouse.operators.latest import pick_one, utc
from reelhouse.plans.catalog import MAX_PAGES, selected_genres
from reelhouse.sinks.files import Writer, verified_partition_write, write_partitions

_INGEST_FIELDS = ["id", "title", "release_date", "popularity", "vote_count", "vote_average"]
_KEY = ["crawl_id", "genre_id"]


def page_state(listing: DataFrame) -> tuple[Column, Column, Column]:
    """(parsed body, results array, good flag) columns of a listing response row."""
    v = J.parse("body")
    results = J.array_of(v, "$.results")
    good = (F.col("http_status") == 200) & J.is_object(v) & (F.size(results) > 0)
    return v, results, good


NEWEST_REQUEST = [("requested_at", "desc"), ("fetch_id", "desc")]


def newest_page_flags(listing: DataFrame) -> DataFrame:
    """Per (crawl, genre, page): status, validity, goodness and result count of its newest request.

    Bodies are parsed where they are read; only these few small values are shuffled.
    """
    v, results, good = page_state(listing)
    flags = listing.select("crawl_id", "genre_id", "page", "fetch_id", "requested_at", "http_status",
                           v.isNotNull().alias("valid"), good.alias("good"),
                           F.coalesce(F.size(results), F.lit(0)).alias("n_results"))
    return pick_one(flags, ["crawl_id", "genre_id", "page"], NEWEST_REQUEST,
                    ["http_status", "valid", "good", "n_results"], [F.min("requested_at").alias("first_requested")])


def page_summary(listing: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per (crawl, genre): pages requested, pages kept (k), movies on kept pages, stop reason, start.

    ``good_j`` counts good pages among 1..j and ``movies_j`` their results; k is the largest j
    with ``good_j == j``. ``next_j`` is why page j is not good, read at j = k + 1.
    """
    pages = newest_page_flags(listing)
    js = range(1, max_pages + 1)
    in_prefix = {j: F.col("good") & (F.col("page") >= 1) & (F.col("page") <= j) for j in js}
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200) | ~F.col("valid")
    reason = F.when(failed, F.lit("error")).otherwise(F.lit("empty"))
    aggs = [F.count(F.lit(1)).cast("int").alias("pages_requested"), F.min("first_requested").alias("started_at")]
    for j in js:
        aggs += [F.count(F.when(in_prefix[j], 1)).alias(f"good_{j}"),
                 F.sum(F.when(in_prefix[j], F.col("n_results")).otherwise(0)).alias(f"movies_{j}"),
                 F.max(F.when(F.col("page") == j, reason)).alias(f"next_{j}")]
    per_key = pages.groupBy(*_KEY).agg(*aggs)
    k = F.greatest(F.lit(0), *[F.when(F.col(f"good_{j}") == j, F.lit(j)).otherwise(F.lit(0)) for j in js])
    per_key = per_key.withColumn("pages_kept", k.cast("int"))
    movies = F.element_at(F.array(F.lit(0).cast("long"), *[F.col(f"movies_{j}").cast("long") for j in js]),
                          F.col("pages_kept") + 1)
    after = F.element_at(F.array(*[F.col(f"next_{j}") for j in js], F.lit(None).cast("string")),
                         F.col("pages_kept") + 1)
    stop = (F.when(F.col("pages_kept") >= max_pages, F.lit("max_pages"))
            .otherwise(F.coalesce(after, F.lit("missing"))))
    return per_key.select(*_KEY, "pages_requested", "pages_kept", movies.alias("movies"), stop.alias("stop_reason"),
                          "started_at")


def latest_pages(listing: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """The kept pages: newest request of each page 1..k of every (crawl, genre), body parsed.

    The one-row-per-key summary drops the other requests. Spark broadcasts it while it is small;
    a log of very many crawls is joined by shuffle.
    """
    summary = page_summary(listing, max_pages).select(*_KEY, "pages_kept", "stop_reason")
    rows = listing.select("crawl_id", "genre_id", "page", "fetch_id", "requested_at", "http_status", "body")
    kept = rows.join(summary, _KEY).where(
        (F.col("page") >= 1) & (F.col("page") <= F.col("pages_kept")))
    pages = pick_one(kept, ["crawl_id", "genre_id", "page"], NEWEST_REQUEST,
                     ["fetch_id", "requested_at", "http_status", "body", "pages_kept", "stop_reason"])
    v, results, good = page_state(pages)
    return pages.withColumn("v", v).withColumn("results", results).withColumn("kept", F.lit(True))


def listing_page_status(listing: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    summary = page_summary(listing, max_pages)
    return summary.withColumn("status", F.when(F.col("pages_kept") > 0, "ok").otherwise("skipped"))


def crawl_completeness(listing: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    status = listing_page_status(listing, max_pages)
    per_crawl = (status.groupBy("crawl_id")
                 .agg(F.min("started_at").alias("started_at"),
                      F.count(F.lit(1)).cast("int").alias("genres"),
                      F.count(F.when(F.col("pages_kept") == max_pages, 1)).cast("int").alias("genres_full"),
                      F.count(F.when((F.col("pages_kept") >= 1) & (F.col("pages_kept") < max_pages), 1))
                      .cast("int").alias("genres_partial"),
                      F.count(F.when(F.col("pages_kept") == 0, 1)).cast("int").alias("genres_empty"),
                      F.sum("movies").cast("long").alias("movies")))
    return per_crawl.select(
        "crawl_id", utc(F.col("started_at")).alias("started_at"), "genres", "genres_full",
        "genres_partial", "genres_empty", "movies")


def _movie_struct_type(fields: list[tuple[str, str]]) -> str:
    return "array<" + J.struct_schema(fields) + ">"


def kept_movie_rows(pages: DataFrame, fields: list[str] = _INGEST_FIELDS) -> DataFrame:
    """One row per results entry of a kept page, with fields read by the fixed movie schema."""
    schema = _movie_struct_type([(n, t) for n, t in MOVIE_FIELDS if n in fields])
    entries = pages.where("kept").select(
        "crawl_id", "genre_id", "page", "requested_at",
        F.posexplode(F.try_variant_get(F.col("v"), "$.results", schema)).alias("pos", "m"))
    return entries.select("crawl_id", "genre_id", "page", F.col("pos").cast("int").alias("pos"), "requested_at",
                          *[F.col("m")[f].alias(f) for f in fields])


def genre_listing_rows(listing: DataFrame, genre_lists: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Movie rows of the kept pages of every selected catalog genre, in every crawl.

    Selected genres are few, so they are joined by broadcast before any
    shuffle: pages of other genres never reach the window.
    """
    genres = selected_genres(genre_lists).select("genre_id", "genre_slug")
    pages = listing.join(F.broadcast(genres.select("genre_id")), "genre_id", "left_semi")
    rows = kept_movie_rows(latest_pages(pages, max_pages))
    return rows.join(F.broadcast(genres), "genre_id")


INGEST_COLUMNS = ["crawl_id", "genre_id", "genre_slug", "page", "pos"] + _INGEST_FIELDS


def genre_listing_ingest(listing: DataFrame, genre_lists: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    return genre_listing_rows(listing, genre_lists, max_pages).select(*INGEST_COLUMNS)


def genre_ingest_report(listing: DataFrame, genre_lists: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per selected genre: movie rows found over all crawls and 'ok' or 'skipped'."""
    genres = selected_genres(genre_lists).select("genre_id", "genre_slug", "genre_pos")
    rows = genre_listing_rows(listing, genre_lists, max_pages).groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("rows"))
    return (genres.join(rows, "genre_id", "left")
            .select("genre_id", "genre_slug", "genre_pos", F.coalesce("rows", F.lit(0)).alias("rows"))
            .withColumn("status", F.when(F.col("rows") > 0, "ok").otherwise("skipped")))


def ingest_run(listing: DataFrame, genre_lists: DataFrame, path: str, attempts: int = 3, pause_seconds: float = 3.0,
               writer: Writer = write_partitions) -> DataFrame:
    """Write the ingested movie rows of every selected genre and report per genre how that went.

    A genre without rows is skipped and keeps its older files. The others are read back and
    written again on a difference; see ``verified_partition_write``.
    """
    rows = genre_listing_ingest(listing, genre_lists)
    written = verified_partition_write(rows, path, "genre_slug", attempts, pause_seconds, writer)
    skipped = F.col("status").isNull()
    return (selected_genres(genre_lists).select("genre_id", "genre_slug").join(written, "genre_slug", "left")
            .select("genre_id", "genre_slug", F.coalesce("expected_rows", F.lit(0)).alias("expected_rows"),
                    F.when(skipped, 0).otherwise(F.col("written_rows")).alias("written_rows"),
                    F.coalesce("attempts", F.lit(0)).alias("attempts"), F.coalesce("status", F.lit("skipped")).alias("status"), "errors"))


def genre_files_latest(listing: DataFrame, genre_lists: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Genre files after merging all crawls: per genre, the newest crawl that produced movies.

    A crawl's age for a genre is the earliest request among its kept pages; the choice is a
    small aggregation over (genre, crawl) followed by a semi-join of the rows.
    """
    rows = genre_listing_rows(listing, genre_lists, max_pages)
    crawls = rows.groupBy("genre_id", "crawl_id").agg(F.min("requested_at").alias("started"))
    chosen = crawls.groupBy("genre_id").agg(
        F.max_by("crawl_id", F.struct("started", "crawl_id")).alias("crawl_id"))
    return rows.join(chosen, ["genre_id", "crawl_id"], "left_semi").select(
        "genre_id", "genre_slug", "crawl_id", "page", "pos", *_INGEST_FIELDS)


def distinct_fetches(listing: DataFrame) -> DataFrame:
    """Listing log with repeated log lines (same fetch_id) collapsed."""
    return listing.dropDuplicates(["fetch_id"])


def page_movies(listing: DataFrame) -> DataFrame:
    """Every results entry of every distinct response whose body is a JSON object."""
    schema = _movie_struct_type(MOVIE_FIELDS)
    fetches = distinct_fetches(listing.select("fetch_id", "crawl_id", "genre_id", "page", "body"))
    v = J.parse("body")
    parsed = fetches.select("fetch_id", "crawl_id", "genre_id", "page",
                            F.when(J.is_object(v), J.get(v, "$.results", schema)).alias("results"))
    return parsed.select("fetch_id", "crawl_id", "genre_id", "page",
                         F.posexplode("results").alias("pos", "m")).select(
        "fetch_id", "crawl_id", "genre_id", "page", F.col("pos").cast("int").alias("pos"),
        *[F.col("m")[n].alias(n) for n, _ in MOVIE_FIELDS])


def rejected_bodies(listing: DataFrame) -> DataFrame:
    """Distinct responses whose body is null, empty, not valid JSON or not a JSON object."""
    v = J.parse("body")
    rejected = listing.where(v.isNull() | ~J.is_object(v))
    return distinct_fetches(rejected.select("fetch_id", "crawl_id", "genre_id", "page"))


QUARANTINE_REASONS = ["http_error", "no_body", "malformed_json", "no_results", "empty_results"]


def classify_fetches(listing: DataFrame) -> DataFrame:
    """Distinct responses with the first reason each is unusable (null when usable)."""
    fetches = distinct_fetches(listing)
    v = J.parse("body")
    results = J.array_of(v, "$.results")
    reason = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "http_error")
              .when(F.col("body").isNull() | (F.col("body") == ""), "no_body")
              .when(v.isNull(), "malformed_json")
              .when(results.isNull(), "no_results")
              .when(F.size(results) == 0, "empty_results"))
    return fetches.withColumn("reason", reason)


def listing_page_quarantine(listing: DataFrame) -> DataFrame:
    return (classify_fetches(listing.select("fetch_id", "crawl_id", "genre_id", "page", "http_status", "body"))
            .where(F.col("reason").isNotNull())
            .select("fetch_id", "crawl_id", "genre_id", "page", "reason"))


def late_arrivals_daily(listing: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    fetches = distinct_fetches(listing.select("fetch_id", "requested_at", "received_at"))
    delay = F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("received_at"))
    return (fetches.groupBy(F.to_date("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(delay > late_after_seconds * 1_000_000, 1)).alias("late"),
                 F.floor(F.max(delay) / 1_000_000).cast("long").alias("max_delay_seconds")))


def schema_drift_report(listing: DataFrame, fields: list[str] = MOVIE_REPORT_FIELDS) -> DataFrame:
    """Counts of JSON value kinds per movie field over all listed movies, to pin a read schema.

    Repeated log lines are removed after each movie is reduced to its kinds, so no body is shuffled.
    """
    v = J.parse("body")
    elements = listing.select("fetch_id", F.posexplode(F.when(J.is_object(v), J.array_of(v, "$.results"))).alias("pos", "e"))
    kinds = F.array(*[
        F.struct(F.lit(f).alias("field"),
                 F.coalesce(J.value_kind(F.variant_get(F.col("e"), f"$.{f}", "variant")),
                            F.lit("missing")).alias("kind"))
        for f in fields])
    return (elements.select("fetch_id", "pos", kinds.alias("kinds")).dropDuplicates(["fetch_id", "pos"])
            .select(F.inline("kinds")).groupBy("field", "kind").agg(F.count(F.lit(1)).alias("n")))
