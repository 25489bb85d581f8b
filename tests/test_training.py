import math

import pandas as pd

from reelhouse.plans import training
from reelhouse.sources.tables import read_table


def test_skip_reasons():
    assert training._skip_reason({}) == "no rows"
    assert training._skip_reason({0: (3, 0), 1: (2, 0), 2: (1, 0)}) == "single class"
    assert training._skip_reason({0: (0, 3), 1: (2, 2), 2: (1, 1)}) == "fold 0 lacks a class"
    assert training._skip_reason({0: (1, 1), 1: (1, 1), 2: (1, 1)}) is None


def test_standardized_features_match_pandas(spark, sf001):
    landed = read_table(spark, sf001, "landed_movies")
    got = training.training_frame(landed).toPandas()
    # the same preparation written directly in pandas over each genre's newest file content
    raw = landed.toPandas()
    raw = raw[raw.source_file.isin([f"movies_{g}.parquet" for g in training.TRAINING_GENRES])]
    newest = raw.sort_values(["landed_at", "batch_id"]).groupby("source_file").tail(1)[["source_file", "batch_id"]]
    rows = raw.merge(newest, on=["source_file", "batch_id"]).drop_duplicates(["source_file", "batch_id", "row_pos"])
    ok = rows.release_date.fillna("").str.fullmatch(r"\d{4}-\d{2}-\d{2}")
    day = pd.to_datetime(rows.release_date.where(ok), format="%Y-%m-%d", errors="coerce")
    rows = rows.assign(release_year=day.dt.year, release_month=day.dt.month,
                       genre=rows.source_file.str.slice(7, -8))
    rows = rows.dropna(subset=training.FEATURES)
    for genre, grp in rows.groupby("genre"):
        mine = got[got.genre == genre].set_index("row_pos").sort_index()
        theirs = grp.set_index("row_pos").sort_index()
        assert list(mine.index) == list(theirs.index)
        for f in training.FEATURES:
            x = theirs[f].astype(float)
            sd = x.std(ddof=1)
            z = (x - x.mean()) / sd if sd and not math.isnan(sd) else x * 0
            assert (mine[f"z_{f}"] - z).abs().max() < 1e-9, (genre, f)
        assert list(mine.label) == [0 if v < 6.5 else 1 for v in theirs.vote_average.fillna(99)]


def test_fold_assignment_is_stable(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "id long")
    a = [r[0] for r in df.select(training.fold_of()).collect()]
    b = [r[0] for r in df.repartition(7).orderBy("id").select(training.fold_of()).collect()]
    assert a == b and set(a) <= {0, 1, 2}
