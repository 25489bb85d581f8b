"""Credits: cast and crew entries of each movie's latest good credits, and people analytics.

A credits response is ``{"id", "cast": [{"id","name","character","order","gender"}],
"crew": [{"id","name","job","department"}]}``. Good credits are the newest 200 response (ties:
larger payload text) that parses to an object holding a cast or crew array. Twenty prolific
people appear across the whole data set, so per-person counts first reduce to distinct
(person, movie) pairs, which partial aggregation combines on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import json as J
from reelhouse.functions.ratings import number_or_null
from reelhouse.operators.latest import pick_one
from reelhouse.operators.topk import top_k
from reelhouse.plans.movies import current_movies
from reelhouse.session import checkpoint_dir

CAST_TYPE = "array<struct<id: bigint, name: string, character: string, `order`: int, gender: int>>"
CREW_TYPE = "array<struct<id: bigint, name: string, job: string, department: string>>"
TOP_CAST_K = 10


def good_payloads(responses: DataFrame, usable) -> DataFrame:
    """Newest usable response per movie_id (ties: larger payload text): movie_id, fetched_at, payload."""
    v = J.parse("payload")
    ok = responses.where((F.col("http_status") == 200) & usable(v)).select("movie_id", "fetched_at", "payload")
    return pick_one(ok, ["movie_id"], [("fetched_at", "desc"), ("payload", "desc")])


def has_people(v):
    return J.is_object(v) & (J.array_of(v, "$.cast").isNotNull() | J.array_of(v, "$.crew").isNotNull())


def good_credits(credits: DataFrame) -> DataFrame:
    """Latest good credits per movie with typed ``cast`` and ``crew`` arrays (null when absent)."""
    best = good_payloads(credits, has_people)
    v = J.parse("payload")
    return best.select("movie_id", "fetched_at", J.get(v, "$.cast", CAST_TYPE).alias("cast"),
                       J.get(v, "$.crew", CREW_TYPE).alias("crew"))


def cast_members(credits: DataFrame) -> DataFrame:
    g = good_credits(credits)
    return (g.select("movie_id", F.posexplode("cast").alias("position", "c"))
            .select("movie_id", F.col("position").cast("int").alias("position"),
                    F.col("c.id").alias("person_id"), F.col("c.name").alias("name"),
                    F.col("c.character").alias("character"), F.col("c.order").alias("cast_order"),
                    F.col("c.gender").alias("gender")))


def crew_members(credits: DataFrame) -> DataFrame:
    g = good_credits(credits)
    return (g.select("movie_id", F.posexplode("crew").alias("position", "c"))
            .select("movie_id", F.col("position").cast("int").alias("position"),
                    F.col("c.id").alias("person_id"), F.col("c.name").alias("name"),
                    F.col("c.job").alias("job"), F.col("c.department").alias("department")))


def credited_people(credits: DataFrame) -> DataFrame:
    """(movie_id, person_id, name, role) for every cast ('cast') and crew ('crew') entry."""
    g = good_credits(credits)
    def entries(array: str):
        return (g.select("movie_id", F.explode(array).alias("p"))
                .select("movie_id", F.col("p.id").alias("person_id"), F.col("p.name").alias("name"),
                        F.lit(array).alias("role")))
    return entries("cast").unionByName(entries("crew")).where(F.col("person_id").isNotNull())


def person_filmography(credits: DataFrame) -> DataFrame:
    people = credited_people(credits)
    per_movie = people.groupBy("person_id", "movie_id", "role").agg(F.min("name").alias("name"))
    return (per_movie.groupBy("person_id")
            .agg(F.min("name").alias("name"),
                 F.count(F.when(F.col("role") == "cast", 1)).alias("cast_movies"),
                 F.count(F.when(F.col("role") == "crew", 1)).alias("crew_movies")))


def top_cast_by_genre(credits: DataFrame, landed: DataFrame, k: int = TOP_CAST_K) -> DataFrame:
    cast = (credited_people(credits).where(F.col("role") == "cast")
            .select("movie_id", "person_id").distinct())
    genres = (current_movies(landed, ["genre_ids"])
              .select(F.col("id").alias("movie_id"), F.explode(F.array_distinct("genre_ids")).alias("genre_id"))
              .where(F.col("genre_id").isNotNull()))
    counts = cast.join(genres, "movie_id").groupBy("genre_id", "person_id").agg(F.count(F.lit(1)).alias("movies"))
    ranked = top_k(counts, ["genre_id"], [F.col("movies").desc(), F.col("person_id").asc()], k)
    return ranked.select("genre_id", F.col("rank").cast("int").alias("rank"), "person_id", "movies")


def director_avg_rating(credits: DataFrame, landed: DataFrame) -> DataFrame:
    directed = (crew_members(credits).where(F.col("job") == "Director")
                .select("person_id", "movie_id").where(F.col("person_id").isNotNull()).distinct())
    ratings = current_movies(landed, ["vote_average"]).select(F.col("id").alias("movie_id"),
                                                              number_or_null("vote_average").alias("rating"))
    return (directed.join(ratings, "movie_id", "left").groupBy("person_id")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.count("rating").alias("rated_movies"),
                 F.avg("rating").alias("avg_rating")))


def co_star_pairs(credits: DataFrame, min_shared: int = 2) -> DataFrame:
    """Pairs of actors in the casts of at least ``min_shared`` movies together.

    A pair can share two movies only if each of its people is in at least two casts, so people
    with a single movie are removed before the per-movie self-join. The join pairs people within
    one movie's cast, which a single credits response bounds; the pair counts then aggregate
    with map-side combining, which absorbs the very frequent pairs of prolific actors.
    """
    cast = (credited_people(credits).where(F.col("role") == "cast")
            .select("movie_id", "person_id").distinct())
    multi = cast.groupBy("person_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    cast = cast.join(multi.select("person_id"), "person_id", "left_semi")
    a = cast.select("movie_id", F.col("person_id").alias("person_a"))
    b = cast.select("movie_id", F.col("person_id").alias("person_b"))
    pairs = a.join(b, "movie_id").where(F.col("person_a") < F.col("person_b"))
    return (pairs.groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") >= min_shared))


def person_components(credits: DataFrame, spark: SparkSession | None = None,
                      checkpoint_every: int = 3) -> DataFrame:
    """Connected components of people linked through shared movies (cast or crew).

    Min-label propagation on the person-movie graph: each movie takes the smallest label of its
    people, then each person the smallest label of its movies. Each round also jumps labels
    (a person takes the label of its label, which lies in the same component), so long chains
    shrink geometrically instead of one hop per round. Rounds repeat until no label changes.
    Every step is an aggregation with map-side combining or an equi-join (AQE splits skewed
    join partitions of prolific people); lineage is cut with ``checkpoint()`` in the cluster's
    shared checkpoint folder every few rounds.
    """
    spark = spark or credits.sparkSession
    checkpoint_dir(spark)
    edges = credited_people(credits).select("movie_id", "person_id").distinct().checkpoint()
    labels = edges.select("person_id").distinct().withColumn("label", F.col("person_id")).checkpoint()
    rounds = 0
    cached = None
    while True:
        rounds += 1
        movie_label = edges.join(labels, "person_id").groupBy("movie_id").agg(F.min("label").alias("m"))
        proposed = edges.join(movie_label, "movie_id").groupBy("person_id").agg(F.min("m").alias("p"))
        stepped = (labels.join(proposed, "person_id", "left")
                   .select("person_id", "label", F.least("label", F.coalesce("p", "label")).alias("step")))
        hop = stepped.select(F.col("person_id").alias("step"), F.col("step").alias("hop"))
        updated = (stepped.join(hop, "step", "left")
                   .select("person_id", "label", F.least("step", F.coalesce("hop", "step")).alias("new")))
        updated = updated.checkpoint() if rounds % checkpoint_every == 0 else updated.cache()
        changed = updated.where(F.col("new") < F.col("label")).limit(1).count()
        if cached is not None:
            cached.unpersist()
        cached = updated if rounds % checkpoint_every else None
        labels = updated.select("person_id", F.col("new").alias("label"))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("person_id", F.col("label").alias("component_id"), "size")


def person_genre_affinity(credits: DataFrame, landed: DataFrame) -> DataFrame:
    """Per person and genre of their current movies: movies in it, all their movies, and the share.

    The total comes along as a genre of its own (null), so that people meet their movies' genres once.
    """
    credited = credited_people(credits).select(F.col("movie_id").alias("id"), "person_id").distinct()
    genres = F.array_union(F.array_compact(F.coalesce("genre_ids", F.array().cast("array<bigint>"))), F.array(F.lit(None).cast("bigint")))
    movies = current_movies(landed, ["genre_ids"]).select("id", F.explode(genres).alias("genre_id"))
    counts = credited.join(movies, "id").groupBy("person_id", "genre_id").agg(F.count("*").alias("movies"))
    everything = F.max(F.when(F.col("genre_id").isNull(), F.col("movies"))).over(Window.partitionBy("person_id"))
    return (counts.withColumn("person_movies", everything).where("genre_id is not null")
            .withColumn("share", F.col("movies") / F.col("person_movies")))


def person_separation(credits: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Smallest number of shared-movie links between everyone credited and the most credited person.

    A breadth-first search: each round takes the people reached last to their movies, and those movies to people not
    reached yet. Rounds are checkpointed in the cluster's shared folder, so a lost executor doesn't repeat earlier ones.
    """
    spark = spark or credits.sparkSession
    checkpoint_dir(spark)
    edges = credited_people(credits).select("movie_id", "person_id").distinct().checkpoint()
    people = edges.groupBy("person_id").agg(F.count("*").alias("movies"))
    front = people.orderBy(F.desc("movies"), "person_id").limit(1).select("person_id", F.lit(0).alias("degrees")).checkpoint()
    reached, degrees = front, 0
    while not front.isEmpty():
        degrees += 1
        movies = edges.join(front, "person_id").select("movie_id").distinct()
        front = (edges.join(movies, "movie_id").select("person_id").distinct().join(reached, "person_id", "left_anti")
                 .withColumn("degrees", F.lit(degrees)).checkpoint())
        reached = reached.unionByName(front)
    return people.join(reached, "person_id", "left").select("person_id", "movies", "degrees")
