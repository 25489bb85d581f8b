"""Physical-plan properties the jobs rely on at scale, read from ``explain`` output."""

import contextlib
import io

from pyspark.sql import functions as F

from reelhouse.operators.latest import pick_one
from reelhouse.plans import dashboard, listing
from reelhouse.sources.tables import Tables


def plan_of(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_latest_row_is_combined_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("t"), F.col("id").alias("v"))
    plan = plan_of(pick_one(df, ["k"], [("t", "desc")], ["v"]), "extended")
    physical = plan.split("== Physical Plan ==")[1]
    assert "partial_max_by" in physical
    assert physical.index("Exchange") < physical.rindex("partial_max_by")


def test_flagship_prunes_columns_and_broadcasts_the_catalog(spark, sf001):
    t = Tables(spark, sf001)
    plan = plan_of(dashboard.genre_top120_avg_rating(t.landed_movies, t.genre_lists))
    assert "BroadcastHashJoin" in plan
    landed_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "source_file" in line][0]
    assert "overview" not in landed_scan and "original_language" not in landed_scan


def test_paging_needs_no_per_key_window(spark, sf001):
    t = Tables(spark, sf001)
    plan = plan_of(listing.genre_listing_ingest(t.listing_pages, t.genre_lists))
    assert "Window " not in plan and "(Window)" not in plan
    assert "partial_max_by" in plan_of(listing.genre_listing_ingest(t.listing_pages, t.genre_lists), "extended")
