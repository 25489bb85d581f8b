import itertools
import random

import pytest

from reelhouse.operators.auc import exact_auc
from reelhouse.operators.latest import pick_one


def test_pick_one_matches_brute_force_with_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = 1 if i % 3 == 0 else rnd.randint(2, 40)  # one key holds a third of the rows
        rows.append((key, rnd.randint(0, 5), rnd.choice(["a", "b", "c"]), rnd.randint(0, 9), i))
    df = spark.createDataFrame(rows, "k long, t long, s string, pos int, payload long").repartition(7)
    got = {r.k: r.payload for r in pick_one(df, ["k"], [("t", "desc"), ("s", "asc"), ("pos", "asc"),
                                                        ("payload", "asc")], ["payload"]).collect()}
    want = {}
    for k, grp in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        best = sorted(grp, key=lambda r: (-r[1], r[2], r[3], r[4]))[0]
        want[k] = best[4]
    assert got == want


def test_exact_auc_small_example(spark):
    labels = [0, 0, 1, 1, 0, 1]
    scores = [0.1, 0.4, 0.4, 0.5, 0.7, 0.9]
    df = spark.createDataFrame([("g", s, lab) for s, lab in zip(scores, labels)], "g string, s double, label int")
    auc = exact_auc(df, ["g"], "s", "label").first()["auc"]
    assert abs(auc - 6.5 / 9) < 1e-12


@pytest.mark.parametrize("range_scores", [1000, 7, 1])
def test_exact_auc_matches_pairwise_count(spark, range_scores):
    rnd = random.Random(3)
    data = [(g, float(rnd.randint(0, 6)), rnd.randint(0, 1)) for g in ("x", "y") for _ in range(80)]
    data += [("y", rnd.random(), rnd.randint(0, 1)) for _ in range(200)]  # many distinct scores
    data.append(("z", 1.0, 1))  # a group with one class has no AUC
    df = spark.createDataFrame(data, "g string, s double, label int")
    got = {r.g: r.auc for r in exact_auc(df, ["g"], "s", "label", range_scores=range_scores).collect()}
    for g in ("x", "y"):
        pos = [s for gg, s, lab in data if gg == g and lab == 1]
        neg = [s for gg, s, lab in data if gg == g and lab == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert abs(got[g] - wins / (len(pos) * len(neg))) < 1e-12
    assert got["z"] is None


def test_movie_history_does_not_depend_on_bucket_size(spark, odd):
    from reelhouse.plans.movies import movie_history
    from reelhouse.sources.tables import read_table
    from tests.conftest import rows_of
    landed = read_table(spark, odd, "landed_movies")
    one_bucket = rows_of(movie_history(landed, bucket_seconds=10 ** 9).collect())
    for seconds in (1, 3600):
        assert rows_of(movie_history(landed, bucket_seconds=seconds).collect()) == one_bucket
