"""Per-genre rating classifiers: preparation, feature statistics, tuning, scoring and metrics.

Each training genre reads the current content of its listing file ``movies_<genre>.parquet``.
Release dates are parsed strictly, ratings become a label (0 below 6.5, else 1; a missing rating
counts as 1), rows missing a feature are dropped, and the four features are standardized within
the genre over all surviving rows (before folds are cut, as the scores are defined).

Tuning is MLlib's ``CrossValidator`` over a logistic-regression grid with 3 folds; folds come
from a hash of the movie id, so they do not depend on partitioning and copies of a movie share
a fold. All genres are prepared in one pass and cached; each genre's search then runs on its
slice, and genres are tuned concurrently from a small thread pool, each search's fits being
ordinary distributed Spark jobs.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import strict_date
from reelhouse.functions.names import FILE_PREFIX, FILE_SUFFIX
from reelhouse.functions.ratings import is_number, rating_label
from reelhouse.operators.auc import exact_auc
from reelhouse.plans.catalog import current_catalog
from reelhouse.plans.movies import current_movies, file_contents
from reelhouse.sinks.files import overwrite, read_if_exists

TRAINING_GENRES = ["crime", "comedy", "drama", "family", "action"]
FEATURES = ["popularity", "vote_count", "release_year", "release_month"]
REG_PARAMS = [0.01, 0.1, 1.0]
ELASTIC_NET_PARAMS = [0.0, 0.5, 1.0]
NUM_FOLDS = 3
CV_PARALLELISM = 4
# Rows per partition of a genre's training slice: every optimizer iteration runs one task per
# partition, so a small genre is fitted on few partitions and a large one spreads out.
ROWS_PER_PARTITION = 500_000


def with_features(rows: DataFrame) -> DataFrame:
    """Adds release_year, release_month and label; keeps every row."""
    day = strict_date("release_date")
    return rows.withColumn("release_year", F.year(day)).withColumn("release_month", F.month(day)).withColumn(
        "label", rating_label("vote_average"))


def complete(rows: DataFrame) -> DataFrame:
    """Rows with every feature present and not NaN (infinities stay)."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & is_number(F.col(f).cast("double"))
    return rows.where(cond)


def genre_rows(landed: DataFrame, genres: list[str] = TRAINING_GENRES) -> DataFrame:
    """Current content of each training genre's file, with features and labels (before the drop)."""
    files = [f"{FILE_PREFIX}{g}{FILE_SUFFIX}" for g in genres]
    content = file_contents(landed.where(F.col("source_file").isin(files)))
    genre = F.regexp_extract("source_file", r"^movies_(.*)\.parquet$", 1)
    return with_features(content.withColumn("genre", genre))


def feature_stats(prepared: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per genre: n, and mean and sample standard deviation of each feature (wide form)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"mean_{f}"), F.stddev_samp(x).alias(f"sd_{f}")]
    return prepared.groupBy("genre").agg(*aggs)


def standardize(rows: DataFrame, stats: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Adds z_<feature> = (x - mean) / sd, or 0 where sd is 0 or undefined.

    ``stats`` holds one row per training genre, so it can always be broadcast.
    """
    out = rows.join(F.broadcast(stats), "genre")
    for f in features:
        sd = F.col(f"sd_{f}")
        z = F.when(sd.isNull() | (sd == 0) | F.isnan(sd), F.lit(0.0)).otherwise(
            (F.col(f).cast("double") - F.col(f"mean_{f}")) / sd)
        out = out.withColumn(f"z_{f}", z)
    return out


def prepared_rows(landed: DataFrame, genres: list[str] = TRAINING_GENRES) -> DataFrame:
    """Rows of each training genre's current file that have every feature, with labels."""
    return complete(genre_rows(landed, genres))


def training_frame(landed: DataFrame, genres: list[str] = TRAINING_GENRES) -> DataFrame:
    prepared = prepared_rows(landed, genres)
    z = standardize(prepared, feature_stats(prepared))
    return z.select("genre", "row_pos", "id", "title", "vote_average", "label",
                    *[F.col(f"z_{f}") for f in FEATURES])


def rating_feature_stats(landed: DataFrame, genres: list[str] = TRAINING_GENRES) -> DataFrame:
    stats = feature_stats(complete(genre_rows(landed, genres)))
    parts = [F.struct(F.lit(f).alias("feature"), F.col(f"mean_{f}").alias("mean"),
                      F.when(F.col("n") >= 2, F.col(f"sd_{f}")).alias("stddev")) for f in FEATURES]
    return stats.select("genre", "n", F.inline(F.array(*parts))).select("genre", "feature", "n", "mean", "stddev")


def label_balance(landed: DataFrame, genres: list[str] = TRAINING_GENRES) -> DataFrame:
    rows = genre_rows(landed, genres)
    ok = F.lit(True)
    for f in FEATURES:
        ok = ok & is_number(F.col(f).cast("double"))
    return (rows.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("rows_in"), F.count(F.when(~ok, 1)).alias("rows_dropped"),
                 F.count(F.when(ok & (F.col("label") == 1), 1)).alias("positives"),
                 F.count(F.when(ok & (F.col("label") == 0), 1)).alias("negatives")))


def feature_auc_by_genre(landed: DataFrame, genres: list[str] = TRAINING_GENRES) -> DataFrame:
    rows = complete(genre_rows(landed, genres))
    long = rows.select("genre", "label", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("score")) for f in FEATURES])))
    return exact_auc(long, ["genre", "feature"], "score", "label")


def fold_of(id_col: str = "id", folds: int = NUM_FOLDS):
    """Fold number from the first 32 bits of the md5 of the id's text: stable across runs."""
    h = F.conv(F.substring(F.md5(F.col(id_col).cast("string")), 1, 8), 16, 10).cast("bigint")
    return (h % folds).cast("int")


def with_vectors(standardized: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Standardized rows with a feature vector and fold, ready for MLlib."""
    assembled = VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="features").transform(standardized)
    return assembled.withColumn("fold", fold_of()).withColumn("label", F.col("label").cast("double"))


def model_frame(landed: DataFrame, genres: list[str] = TRAINING_GENRES) -> DataFrame:
    return with_vectors(training_frame(landed, genres))


@dataclass
class GenreResult:
    genre: str
    status: str
    reason: str | None = None
    n_rows: int = 0
    positives: int = 0
    reg_param: float | None = None
    elastic_net_param: float | None = None
    cv_auc: float | None = None
    train_auc: float | None = None
    train_accuracy: float | None = None
    model: LogisticRegressionModel | None = field(default=None, repr=False)
    scaling: dict[str, float] | None = field(default=None, repr=False)  # mean_<feature> and sd_<feature> of the training rows


def _skip_reason(counts: dict[int, tuple[int, int]]) -> str | None:
    """Why a genre cannot be tuned, from per-fold (positives, negatives)."""
    pos = sum(p for p, _ in counts.values())
    neg = sum(n for _, n in counts.values())
    if pos + neg == 0:
        return "no rows"
    if pos == 0 or neg == 0:
        return "single class"
    for f in range(NUM_FOLDS):
        p, n = counts.get(f, (0, 0))
        if p == 0 or n == 0:
            return f"fold {f} lacks a class"
        if pos - p == 0 or neg - n == 0:
            return f"training split without fold {f} lacks a class"
    return None


def score(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Adds p_high (probability of label 1) and prediction (1.0 when p_high > 0.5)."""
    scored = model.transform(rows)
    return scored.withColumn("p_high", vector_to_array("probability")[1]).withColumn(
        "prediction", F.when(F.col("p_high") > 0.5, 1.0).otherwise(0.0))


def tune_genre(frame: DataFrame, genre: str, counts: dict[int, tuple[int, int]],
               reg_params=REG_PARAMS, elastic_net_params=ELASTIC_NET_PARAMS) -> GenreResult:
    n = sum(p + q for p, q in counts.values())
    positives = sum(p for p, _ in counts.values())
    reason = _skip_reason(counts)
    if reason:
        return GenreResult(genre, "skipped", reason, n, positives)
    partitions = max(1, -(-n // ROWS_PER_PARTITION))
    rows = frame.where(F.col("genre") == genre).repartition(partitions).persist()
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="binomial")
    grid = (ParamGridBuilder().addGrid(lr.regParam, list(reg_params))
            .addGrid(lr.elasticNetParam, list(elastic_net_params)).build())
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator, numFolds=NUM_FOLDS,
                        foldCol="fold", parallelism=CV_PARALLELISM)
    fitted = cv.fit(rows)
    best = max(range(len(grid)), key=lambda i: (fitted.avgMetrics[i], -i))
    model = fitted.bestModel
    scored = score(model, rows)
    train_auc = exact_auc(scored.withColumn("_g", F.lit(genre)), ["_g"], "p_high", "label").first()["auc"]
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    rows.unpersist()
    return GenreResult(genre, "ok", None, n, positives, float(grid[best][lr.regParam]),
                       float(grid[best][lr.elasticNetParam]), float(fitted.avgMetrics[best]),
                       float(train_auc), float(accuracy), model)


def data_key(prepared: DataFrame) -> str:
    """Names prepared training rows by their content, whatever their order."""
    row = prepared.agg(F.count(F.lit(1)), F.sum(F.xxhash64("genre", "id", "label", *FEATURES).cast("decimal(38,0)"))).first()
    return f"{row[0]}_{row[1] or 0}".replace("-", "m")


def save_results(spark, results: dict[str, GenreResult], path: str, features: list[str] = FEATURES) -> None:
    """Save each tuned genre's model and scaling, then the report, which marks them as complete."""
    for genre, r in results.items():
        if r.model is not None:
            r.model.write().overwrite().save(f"{path}/{genre}")
    overwrite(scaling_frame(spark, results, features), f"{path}/scaling")
    overwrite(results_report(spark, results), f"{path}/report")


def load_results(spark, path: str) -> dict[str, GenreResult] | None:
    """Tuning results, models and scaling as saved at ``path``; None where nothing complete was saved."""
    report = read_if_exists(spark, f"{path}/report")
    if report is None:
        return None
    scaling = {(saved := r.asDict()).pop("genre"): saved for r in spark.read.parquet(f"{path}/scaling").collect()}
    model = lambda r: LogisticRegressionModel.load(f"{path}/{r['genre']}") if r["status"] == "ok" else None
    return {r["genre"]: GenreResult(**r.asDict(), model=model(r), scaling=scaling.get(r["genre"])) for r in report.collect()}


def tune_rows(prepared: DataFrame, genres: list[str], features: list[str] = FEATURES, **grid) -> dict[str, GenreResult]:
    """Tune every genre on its prepared rows; a genre that cannot be tuned is reported and the rest go on.

    A null feature counts as the genre's mean.
    """
    spark = prepared.sparkSession
    scaling = {r["genre"]: {c: r[c] for c in scaling_columns(features)} for r in feature_stats(prepared, features).collect()}
    standardized = standardize(prepared, scaling_rows(spark, scaling, features), features).fillna(0.0, [f"z_{f}" for f in features])
    frame = with_vectors(standardized, features).select("genre", "id", "label", "features", "fold").persist()
    counts: dict[str, dict[int, tuple[int, int]]] = {g: {} for g in genres}
    for r in frame.groupBy("genre", "fold").agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).collect():
        counts[r["genre"]][r["fold"]] = (int(r["p"]), int(r["n"] - r["p"]))

    def run(g: str) -> GenreResult:
        try:
            return replace(tune_genre(frame, g, counts[g], **grid), scaling=scaling.get(g))
        except Exception as err:  # one genre's failure is reported; the others still train
            n, positives = sum(p + q for p, q in counts[g].values()), sum(p for p, _ in counts[g].values())
            return GenreResult(g, "failed", f"training failed: {err}", n, positives)

    with ThreadPoolExecutor(max_workers=len(genres) or 1) as pool:
        results = dict(zip(genres, pool.map(run, genres)))
    frame.unpersist()
    return results


def tune_all(landed: DataFrame, genres: list[str] = TRAINING_GENRES, **grid) -> dict[str, GenreResult]:
    """Tune every training genre on the current content of its listing file."""
    return tune_rows(prepared_rows(landed, genres), genres, **grid)


def saved_results(prepared: DataFrame, root: str, genres: list[str] = TRAINING_GENRES) -> dict[str, GenreResult]:
    """Tuning results for the prepared rows as loaded from storage under ``root``.

    Tuning is the expensive step, so it is done only if no results were saved for the same rows. A run in which a
    genre's training failed is saved apart and not used again.
    """
    spark = prepared.sparkSession
    path = f"{root}/{data_key(prepared)}"
    results = load_results(spark, path)
    if results is None:
        results = tune_rows(prepared, genres)
        if any(r.status == "failed" for r in results.values()):
            path = f"{path}_{uuid.uuid4().hex[:12]}"
        save_results(spark, results, path)
        results = load_results(spark, path)
    return results


def results_report(spark, results: dict[str, GenreResult]) -> DataFrame:
    rows = [(r.genre, r.status, r.reason, r.n_rows, r.positives, r.reg_param, r.elastic_net_param, r.cv_auc,
             r.train_auc, r.train_accuracy) for r in results.values()]
    return spark.createDataFrame(rows, "genre string, status string, reason string, n_rows bigint, positives bigint, "
                                       "reg_param double, elastic_net_param double, cv_auc double, "
                                       "train_auc double, train_accuracy double")


def scaling_columns(features: list[str] = FEATURES) -> list[str]:
    return [f"{kind}_{f}" for f in features for kind in ("mean", "sd")]


def scaling_rows(spark, scaling: dict[str, dict[str, float]], features: list[str] = FEATURES) -> DataFrame:
    columns = scaling_columns(features)
    return spark.createDataFrame([(g, *[s[c] for c in columns]) for g, s in scaling.items()], "genre string, " + ", ".join(f"{c} double" for c in columns))


def scaling_frame(spark, results: dict[str, GenreResult], features: list[str] = FEATURES) -> DataFrame:
    """One row per tuned genre: the means and deviations its features were standardized with."""
    return scaling_rows(spark, {g: r.scaling for g, r in results.items() if r.model is not None}, features)


def coefficients(spark, results: dict[str, GenreResult]) -> DataFrame:
    """One row per tuned genre: its model's intercept and the weight of each standardized feature."""
    rows = [(g, float(r.model.intercept), *[float(x) for x in r.model.coefficients.toArray()])
            for g, r in results.items() if r.model is not None]
    schema = "genre string, intercept double, " + ", ".join(f"w_{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def score_all(rows: DataFrame, coefs: DataFrame) -> DataFrame:
    """Adds p_high and prediction to rows of every genre in one pass.

    The fitted models are logistic, so the probability of label 1 is the sigmoid of the
    intercept plus the weighted standardized features; the per-genre weights are a tiny table
    joined by broadcast, which keeps scoring in built-in expressions.
    """
    margin = F.col("intercept")
    for f in FEATURES:
        margin = margin + F.col(f"w_{f}") * F.col(f"z_{f}")
    scored = rows.join(F.broadcast(coefs), "genre").withColumn("p_high", 1.0 / (1.0 + F.exp(-margin)))
    return (scored.withColumn("prediction", F.when(F.col("p_high") > 0.5, 1.0).otherwise(0.0))
            .drop("intercept", *[f"w_{f}" for f in FEATURES]))


def score_prepared(prepared: DataFrame, results: dict[str, GenreResult]) -> DataFrame:
    """Prepared rows of the tuned genres with p_high and prediction; nothing is fitted again."""
    spark = prepared.sparkSession
    return score_all(standardize(prepared, scaling_frame(spark, results)), coefficients(spark, results))


def predictions(landed: DataFrame, results: dict[str, GenreResult]) -> DataFrame:
    """Every training row of each tuned genre scored by its genre's model."""
    tuned = [g for g, r in results.items() if r.model is not None]
    scored = score_prepared(prepared_rows(landed, tuned), results)
    return scored.select("genre", "row_pos", "id", "title", "vote_average", F.col("label").cast("int").alias("label"),
                         "p_high", "prediction")


def confusion(preds: DataFrame) -> DataFrame:
    return preds.groupBy("genre", "label", "prediction").agg(F.count(F.lit(1)).alias("count"))


def current_rows(landed: DataFrame, genre_lists: DataFrame, genres: list[str] = TRAINING_GENRES) -> DataFrame:
    """Current movies of the catalog genres whose lower-case name is one of ``genres``, prepared as in training."""
    cat = current_catalog(genre_lists).select("genre_id", F.lower("genre_name").alias("genre")).where(F.col("genre").isin(genres))
    cur = current_movies(landed, ["popularity", "vote_count", "vote_average", "release_date", "genre_ids"])
    members = (cur.select("*", F.explode(F.array_distinct("genre_ids")).alias("genre_id"))
               .join(F.broadcast(cat), "genre_id"))
    return complete(with_features(members))


def batch_scoring(landed: DataFrame, genre_lists: DataFrame, results: dict[str, GenreResult]) -> DataFrame:
    """Scores every current movie of each tuned genre with that genre's model.

    Features are prepared as in training and standardized with the means and deviations saved with the model.
    """
    tuned = [g for g, r in results.items() if r.model is not None]
    return score_prepared(current_rows(landed, genre_lists, tuned), results).select("genre", "id", "p_high", "prediction")


def scoring_drift(landed: DataFrame, genre_lists: DataFrame, genres: list[str] = TRAINING_GENRES) -> DataFrame:
    """Per genre and feature: means over training rows and over current movies, and their distance.

    ``shift`` is the distance in standard deviations of the training rows, 0 where these don't vary. A genre or
    feature without rows on one side has null there.
    """
    def long_form(rows: DataFrame, side: str) -> DataFrame:
        parts = [F.struct(F.lit(f).alias("feature"), F.col(f"mean_{f}").alias(f"{side}_mean"), F.col(f"sd_{f}").alias(f"{side}_sd")) for f in FEATURES]
        return feature_stats(rows).select("genre", F.col("n").alias(f"{side}_n"), F.inline(F.array(*parts)))

    every = landed.sparkSession.createDataFrame([(g, f) for g in genres for f in FEATURES], "genre string, feature string")
    both = (every.join(long_form(prepared_rows(landed, genres), "train"), ["genre", "feature"], "left")
            .join(long_form(current_rows(landed, genre_lists, genres), "current"), ["genre", "feature"], "left"))
    difference, sd = F.col("current_mean") - F.col("train_mean"), F.coalesce("train_sd", F.lit(0.0))
    return both.select("genre", "feature", F.coalesce("train_n", F.lit(0)).alias("train_n"), F.coalesce("current_n", F.lit(0)).alias("current_n"),
                       "train_mean", "current_mean", difference.alias("difference"),
                       F.when(difference.isNotNull(), F.when(sd > 0, difference / sd).otherwise(0.0)).alias("shift"))
