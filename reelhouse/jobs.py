"""Entry points: each job reads the raw tables under ``base_dir`` and returns its result.

Every function takes ``(spark, base_dir)``. Jobs whose purpose includes writing (tables,
partitioned files, quarantine sets) write under the session's shared output folder
(``spark.reelhouse.output.dir``, else the warehouse) and return what they wrote, read back. Jobs that
replace only some partitions write to a fresh run folder unless given ``out_dir``, so results
never mix with partitions left by runs over other inputs; pass the same ``out_dir`` on every
run to keep one set of files up to date.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.json import LISTED_FIELDS
from reelhouse.functions.names import PREDICTION_PREFIX
from reelhouse.operators.latest import utc
from reelhouse.plans import (archive, backtest, catalog, credits, dashboard, details, enrich, enriched, landings, listing, load,
                             movies, recommend, refresh, requests, reviews, training, warehouse)
from reelhouse.session import REPEATED_KEYS_CONF, new_run_dir, shared_dir
from reelhouse.sinks.files import merge_by_key, overwrite, overwrite_table, read_back, write_partitions
from reelhouse.sources.tables import Tables


log = logging.getLogger(__name__)


def _t(spark: SparkSession, base_dir: str) -> Tables:
    spark.conf.set(REPEATED_KEYS_CONF, "true")  # also in sessions that build_session() didn't make
    return Tables(spark, base_dir)


# Catalog ---------------------------------------------------------------------------------------

def _write_apart(df: DataFrame, name: str, bad: str) -> DataFrame:
    """Write usable and quarantined rows to separate datasets; return the quarantined ones.

    ``bad`` is a boolean SQL expression that marks quarantined rows.
    """
    root = new_run_dir(df.sparkSession, name)
    checked = df.withColumn("_quarantined", F.expr(bad))
    write_partitions(checked, root, ["_quarantined"])
    return read_back(df.sparkSession, f"{root}/_quarantined=true", df)


def genre_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current genre catalog, written as the genre table (replacing the previous one)."""
    path = f"{shared_dir(spark)}/genre_catalog"
    overwrite(catalog.genre_catalog(_t(spark, base_dir).genre_lists), path)
    return spark.read.parquet(path)


def dataset_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current catalog genre: its slug, listing file name, table name and prediction table name."""
    return catalog.dataset_names(_t(spark, base_dir).genre_lists)


def genre_request_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing requests of one crawl: pages 1 to 6, sorted by popularity, of each of the first ten genres."""
    return catalog.genre_request_plan(_t(spark, base_dir).genre_lists)


def catalog_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genres added, removed, renamed or moved between successive good en-US catalog responses."""
    return catalog.catalog_changes(_t(spark, base_dir).genre_lists)


# Landed movies ---------------------------------------------------------------------------------

def movie_current(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Current row per movie, merged by id into the movie table (a fresh one unless given).

    Landings can be merged in any order: the newest observation stays, and a batch counts once.
    """
    path = table_path or new_run_dir(spark, "movie_current")
    states = movies.movie_states(_t(spark, base_dir).landed_movies)
    return movies.movies_of_states(merge_by_key(states, path, ["id"], resolve=movies.merge_movie_states))


def movie_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions of each movie's title and rating across landings, with validity intervals."""
    return movies.movie_history(_t(spark, base_dir).landed_movies)


def movie_genre_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (movie, genre) links seen in any landing, with the first crawl that carried each."""
    return movies.movie_genre_bridge(_t(spark, base_dir).landed_movies)


def release_date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw release date with its strict parse (date, year, month) and row count."""
    return movies.release_date_parse(_t(spark, base_dir).landed_movies)


def landed_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct positions, copies and distinct movies of every landed file per batch."""
    return movies.landed_batch_counts(_t(spark, base_dir).landed_movies)


def landed_row_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows unfit for training, written apart from the good rows."""
    checked = movies.landed_row_checks(_t(spark, base_dir).landed_movies)
    bad = _write_apart(checked, "landed_rows_checked", "size(reasons) > 0")
    return bad.select("source_file", "batch_id", "row_pos", "id", "reasons")


# Dashboard -------------------------------------------------------------------------------------

def avg_rating_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard: per catalog genre, current movies, rated movies and their unweighted average rating."""
    t = _t(spark, base_dir)
    return dashboard.avg_rating_by_genre(t.landed_movies, t.genre_lists)


def genre_top_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 120 most popular current movies of each of the first ten catalog genres, ranked."""
    t = _t(spark, base_dir)
    return dashboard.genre_top_movies(t.landed_movies, t.genre_lists)


def genre_top120_avg_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per selected genre: how many of its 120 most popular current movies there are, and their average rating."""
    t = _t(spark, base_dir)
    return dashboard.genre_top120_avg_rating(t.landed_movies, t.genre_lists)


def top_movies_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard: the ten most popular current movies of each release year."""
    return dashboard.top_movies_by_year(_t(spark, base_dir).landed_movies)


def production_trend_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard: distinct current movies released per year (strictly parsed dates only)."""
    return dashboard.production_trend_year(_t(spark, base_dir).landed_movies)


def production_trend_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard: distinct current movies released per calendar month."""
    return dashboard.production_trend_month(_t(spark, base_dir).landed_movies)


def genre_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard: average rating of each catalog genre at the end of every month, as known at that time."""
    t = _t(spark, base_dir)
    return dashboard.genre_rating_trend(t.landed_movies, t.genre_lists)


def language_share_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog genre and original language: current movies and their share of the genre."""
    t = _t(spark, base_dir)
    return dashboard.language_share_by_genre(t.landed_movies, t.genre_lists)


def genre_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of genres listed on the same current movie: count and Jaccard similarity."""
    return dashboard.genre_cooccurrence(_t(spark, base_dir).landed_movies)


# Listing responses -----------------------------------------------------------------------------

def listing_page_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl and genre: pages requested and kept, movies on kept pages, why paging stopped."""
    return listing.listing_page_status(_t(spark, base_dir).listing_pages).drop("started_at")


def crawl_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl: when it started and how many genres were fetched fully, partly or not at all."""
    return listing.crawl_completeness(_t(spark, base_dir).listing_pages)


def page_movies_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie rows of every parseable listing response; rejected bodies are counted in the log."""
    pages = _t(spark, base_dir).listing_pages
    rejected = listing.rejected_bodies(pages).count()
    log.info("page_movies_flatten: %d rejected bodies under %s", rejected, base_dir)
    return listing.page_movies(pages)


def listing_page_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable listing responses with a reason, written apart from the usable ones."""
    checked = listing.classify_fetches(_t(spark, base_dir).listing_pages)
    bad = _write_apart(checked, "listing_pages_checked", "reason IS NOT NULL")
    return bad.select("fetch_id", "crawl_id", "genre_id", "page", "reason")


def late_arrivals_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request day: distinct requests, those logged over an hour late, and the largest delay."""
    return listing.late_arrivals_daily(_t(spark, base_dir).listing_pages)


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of JSON value kinds per listed-movie field, to pin or revise the read schema."""
    return listing.schema_drift_report(_t(spark, base_dir).listing_pages)


def genre_listing_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ingest: kept-page movie rows of the selected genres, written per genre slug.

    Only genres with rows are replaced, so a genre whose pages all failed keeps its older
    files; rerunning rewrites the same partitions without duplicates. A report says of each genre whether it was
    written, skipped or failed. Returns the rows as written, read back.
    """
    t = _t(spark, base_dir)
    run = new_run_dir(spark, "genre_listing")
    path = out_dir or f"{run}/genres"
    rows = listing.genre_listing_ingest(t.listing_pages, t.genre_lists)
    overwrite(listing.ingest_run(t.listing_pages, t.genre_lists, path), f"{run}/report")
    return read_back(spark, path, rows).select(*listing.INGEST_COLUMNS)


def genre_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per selected genre: movie rows its kept listing pages gave over all crawls, ok or skipped."""
    t = _t(spark, base_dir)
    return listing.genre_ingest_report(t.listing_pages, t.genre_lists)


def genre_files_latest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Genre files after all crawls; only partitions of genres with rows are overwritten."""
    t = _t(spark, base_dir)
    path = out_dir or new_run_dir(spark, "genre_files")
    rows = listing.genre_files_latest(t.listing_pages, t.genre_lists)
    write_partitions(rows, path, ["genre_slug"])
    return read_back(spark, path, rows).select("genre_id", "genre_slug", "crawl_id", "page", "pos", "id", "title",
                                           "release_date", "popularity", "vote_count", "vote_average")


def listing_archive(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every field of every listed movie of all crawls; the table gains a column for each new field."""
    t = _t(spark, base_dir)
    table = archive.archive_listings(t.listing_pages, t.genre_lists, "listing_archive", out_dir or new_run_dir(spark, "listing_archive"))
    return table.select(*archive.KEYS, *[name for name, _ in LISTED_FIELDS], "more_fields")


# Credits and people ----------------------------------------------------------------------------

def cast_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cast entry of each movie's latest good credits."""
    return credits.cast_members(_t(spark, base_dir).movie_credits)


def crew_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per crew entry of each movie's latest good credits."""
    return credits.crew_members(_t(spark, base_dir).movie_credits)


def person_filmography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person: movies acted in and crewed, and a stable display name."""
    return credits.person_filmography(_t(spark, base_dir).movie_credits)


def top_cast_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre: the ten people in the casts of the most current movies of that genre."""
    t = _t(spark, base_dir)
    return credits.top_cast_by_genre(t.movie_credits, t.landed_movies)


def director_avg_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per director: movies directed, how many are rated, and their average current rating."""
    t = _t(spark, base_dir)
    return credits.director_avg_rating(t.movie_credits, t.landed_movies)


def co_star_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of actors who share the casts of at least two movies."""
    return credits.co_star_pairs(_t(spark, base_dir).movie_credits)


def person_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collaboration clusters: each person's component (smallest member id) and its size."""
    return credits.person_components(_t(spark, base_dir).movie_credits, spark)


def person_genre_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and genre: how many of the person's current movies are of that genre, and their share."""
    t = _t(spark, base_dir)
    return credits.person_genre_affinity(t.movie_credits, t.landed_movies)


def person_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many shared movies lie between everyone credited and the most credited person."""
    return credits.person_separation(_t(spark, base_dir).movie_credits, spark)


# Details ---------------------------------------------------------------------------------------

def movie_details_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed movie with the flattened fields of its latest good detail response."""
    t = _t(spark, base_dir)
    return details.movie_details_latest(t.landed_movies, t.movie_details)


def details_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable detail responses with a reason, written apart from the usable ones."""
    checked = details.classify_details(_t(spark, base_dir).movie_details)
    bad = _write_apart(checked, "movie_details_checked", "reason IS NOT NULL")
    return bad.select("movie_id", utc(F.col("fetched_at")).alias("fetched_at"), "http_status",
                      "reason")


def budget_revenue_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release year: movies with known budget and revenue, their totals and ratio."""
    return details.budget_revenue_by_year(_t(spark, base_dir).movie_details)


def country_production_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies per production country and release year, from latest good details."""
    return details.country_production_trend(_t(spark, base_dir).movie_details)


# Reviews ---------------------------------------------------------------------------------------

def reviews_current(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Current version per review, merged by review_id into the review table; an older fetch never replaces a newer one."""
    path = table_path or new_run_dir(spark, "reviews_current")
    states = reviews.review_states(_t(spark, base_dir).movie_reviews)
    return reviews.reviews_of_states(merge_by_key(states, path, ["review_id"], resolve=reviews.merge_review_states))


def review_edit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews edited after their first fetch, with whether the rating or the text changed."""
    return reviews.review_edit_log(_t(spark, base_dir).movie_reviews)


def review_stats_by_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie: current review versions, rated ones, average reviewer rating, first and last review."""
    return reviews.review_stats_by_movie(_t(spark, base_dir).movie_reviews)


def review_language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current review versions per language tag as fetched, with shares."""
    return reviews.review_language_mix(_t(spark, base_dir).movie_reviews)


def review_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews written per month and language, with distinct movies reviewed."""
    return reviews.review_monthly_volume(_t(spark, base_dir).movie_reviews)


def review_author_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author: reviews, distinct movies and average rating."""
    return reviews.review_author_activity(_t(spark, base_dir).movie_reviews)


def review_sentiment_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog genre: current reviews of its movies and the reviewers' average rating."""
    t = _t(spark, base_dir)
    return dashboard.review_sentiment_by_genre(t.movie_reviews, t.landed_movies, t.genre_lists)


def review_word_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred most frequent words of current en-US reviews, with document counts."""
    return reviews.review_word_frequency(_t(spark, base_dir).movie_reviews)


def review_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile review length per language."""
    return reviews.review_length_quantiles(_t(spark, base_dir).movie_reviews)


def review_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty movies with the most current reviews (counted exactly)."""
    return reviews.review_heavy_hitters(_t(spark, base_dir).movie_reviews)


def movie_review_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed movie with the texts of its first fifty en-US first-page reviews."""
    t = _t(spark, base_dir)
    return reviews.movie_review_texts(t.landed_movies, t.movie_reviews)


def also_reviewed_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each movie, the ten others that most of its reviewers also reviewed."""
    return recommend.also_reviewed_movies(_t(spark, base_dir).movie_reviews)


def reviewer_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each reviewer, the ten movies with the highest predicted rating that they haven't reviewed."""
    return recommend.reviewer_recommendations(_t(spark, base_dir).movie_reviews, new_run_dir(spark, "recommendations"))


# Enrichment ------------------------------------------------------------------------------------

def movie_credits_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed movie with cast and crew sizes, lead actor and directors from its latest good credits."""
    t = _t(spark, base_dir)
    return enrich.movie_credits_latest(t.landed_movies, t.movie_credits)


def movie_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide row per current movie, written over the enriched movie table."""
    t = _t(spark, base_dir)
    path = f"{shared_dir(spark)}/movie_enriched"
    overwrite(enrich.movie_enriched(t.landed_movies, t.movie_details, t.movie_credits, t.movie_reviews), path)
    return spark.read.parquet(path)


def movie_request_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Details, credits and reviews requests of every landed movie, and whether the logs hold a good answer."""
    t = _t(spark, base_dir)
    return requests.movie_request_plan(t.landed_movies, t.movie_details, t.movie_credits, t.movie_reviews)


# Warehouse load --------------------------------------------------------------------------------

def manifest_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every manifest entry into its table; the full report (with errors) is written too."""
    t = _t(spark, base_dir)
    run = new_run_dir(spark, "manifest_load")
    report = load.manifest_load(t.load_manifest, t.landed_movies, f"{shared_dir(spark)}/tables")
    overwrite(report, f"{run}/report")
    return spark.read.parquet(f"{run}/report").select("entry_pos", "file_name", "table_name", "rows", "status")


def warehouse_build(spark: SparkSession, base_dir: str, database: str = "reelhouse") -> DataFrame:
    """Build the linked tables of movies, genres, credits, details and reviews; report rows and broken references.

    The full report, with the error text of failed tables, is written too.
    """
    t = _t(spark, base_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    report = warehouse.build(warehouse.linked_tables(t), database, f"{shared_dir(spark)}/tables")
    path = f"{new_run_dir(spark, 'warehouse_build')}/report"
    overwrite(report, path)
    return spark.read.parquet(path).drop("error")


def loaded_genre_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Content of every table after the manifest load, stated from the manifest and the files."""
    t = _t(spark, base_dir)
    return load.loaded_genre_tables(t.load_manifest, t.landed_movies)


def verified_genre_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every genre file's current content per genre slug, verify by read-back, report per genre."""
    return load.verified_genre_write(_t(spark, base_dir).landed_movies, new_run_dir(spark, "genre_files")).drop("errors")


def ingest_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ingest run with verified writes: per genre whether its movies were written, and in how many attempts.

    The full report, with the error text of every failed attempt, is written beside the genre files.
    """
    t = _t(spark, base_dir)
    run = new_run_dir(spark, "ingest")
    overwrite(listing.ingest_run(t.listing_pages, t.genre_lists, f"{run}/genres"), f"{run}/report")
    return spark.read.parquet(f"{run}/report").drop("errors")


# Rating classifiers ----------------------------------------------------------------------------

def tuned_models(spark: SparkSession, base_dir: str) -> dict:
    """Per-genre tuning results, with fitted models and scaling, for the tables under ``base_dir``."""
    return training.saved_results(training.prepared_rows(_t(spark, base_dir).landed_movies), _models_dir(spark))


def _models_dir(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/rating_classifiers"


def training_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per training genre: prepared rows with labels and standardized features."""
    return training.training_frame(_t(spark, base_dir).landed_movies)


def rating_feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per training genre and feature: rows, mean and sample standard deviation used to standardize."""
    return training.rating_feature_stats(_t(spark, base_dir).landed_movies)


def label_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per training genre: rows before and after preparation and the label split."""
    return training.label_balance(_t(spark, base_dir).landed_movies)


def feature_auc_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per training genre: exact AUC of each raw feature as a score for the rating label."""
    return training.feature_auc_by_genre(_t(spark, base_dir).landed_movies)


def rating_classifier_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune and fit each training genre's classifier by cross-validation; report its scores."""
    return training.results_report(spark, tuned_models(spark, base_dir))


def rating_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows scored by their genre's model; one prediction table written per genre."""
    results = tuned_models(spark, base_dir)
    preds = training.predictions(_t(spark, base_dir).landed_movies, results)
    root = new_run_dir(spark, "predictions")
    write_partitions(preds, f"{root}/all", ["genre"])
    written = read_back(spark, f"{root}/all", preds)
    for genre in results:
        if results[genre].model is not None:
            table = written.where(F.col("genre") == genre)
            name = f"{PREDICTION_PREFIX}{genre}"
            overwrite_table(table.select("id", "title", "vote_average", "p_high", "prediction"), name)
    return written.select("genre", "row_pos", "id", "title", "vote_average", "p_high", "prediction")


def rating_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre: the confusion matrix of its classifier on its training rows."""
    results = tuned_models(spark, base_dir)
    cells = training.confusion(training.predictions(_t(spark, base_dir).landed_movies, results))
    return cells.orderBy("genre", "label", "prediction")


def rating_batch_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every current movie of each training genre with that genre's classifier."""
    t = _t(spark, base_dir)
    return training.batch_scoring(t.landed_movies, t.genre_lists, tuned_models(spark, base_dir))


def rating_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each genre's saved classifier judged on the listing that landed after the one it was trained on."""
    landings = backtest.last_landings(_t(spark, base_dir).landed_movies)
    before = landings.where("age = 1")
    return backtest.judge(landings.where("age = 0"), before, training.saved_results(before, _models_dir(spark)))


def scoring_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per training genre and feature: how far current movies have moved from the rows its classifier was trained on."""
    t = _t(spark, base_dir)
    return training.scoring_drift(t.landed_movies, t.genre_lists)


def rating_enriched_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per training genre: what details, credits and reviews add to its classifier; the richer models are saved."""
    t = _t(spark, base_dir)
    rows = enriched.enriched_rows(t.landed_movies, t.movie_details, t.movie_credits, t.movie_reviews)
    return enriched.compare_classifiers(rows, f"{new_run_dir(spark, 'enriched_classifiers')}")


def catalog_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole project in one run: genre files, tables, classifiers and predictions, with one report row per genre.

    The full report, with the error text of failed genres, is written beside the genre files.
    """
    t = _t(spark, base_dir)
    run = new_run_dir(spark, "refresh")
    report = refresh.catalog_refresh(t.listing_pages, t.genre_lists, f"{run}/files", f"{shared_dir(spark)}/tables", f"{run}/models")
    overwrite(report, f"{run}/report")
    return spark.read.parquet(f"{run}/report").drop("error")


# Genre file landings ---------------------------------------------------------------------------

def genre_daily_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre file and crawl day: rows, distinct movies, mean and maximum popularity."""
    return landings.genre_daily_popularity(_t(spark, base_dir).landed_movies)


def popularity_rank_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's rank in a genre file landing against the file's previous landing."""
    return landings.popularity_rank_changes(_t(spark, base_dir).landed_movies)


def rising_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing of a genre file: the ten movies whose popularity rose most since the previous landing."""
    return landings.rising_movies(_t(spark, base_dir).landed_movies)


def distinct_movies_per_file_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre file: exact rows and an approximate count of distinct movies."""
    return landings.distinct_movies_per_file_approx(_t(spark, base_dir).landed_movies)


def listing_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each movie stayed in a genre's listing without a break, and how high it ranked."""
    return landings.listing_runs(_t(spark, base_dir).landed_movies)


def popularity_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre file: approximate median, 90th and 99th percentile popularity."""
    return landings.popularity_quantiles_approx(_t(spark, base_dir).landed_movies)
