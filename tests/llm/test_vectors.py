"""Vector codes and whitening against plain versions on small odd rows."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, index long, code string"
NAN, INFINITE = float("nan"), float("inf")


def made_up_rows(n=400, width=8):
    """Made-up vectors: clusters, many copies of one vector, ties, rows that can't be used, null and repeated ids."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, width))
    vectors = [(centres[i % 5] + rng.normal(scale=0.2, size=width)).astype(np.float32).tolist() for i in range(n)]
    for i in range(0, n, 3):
        vectors[i] = vectors[0]
    rows = [(i * 7 % n, v, (0, 1, None)[i % 3]) for i, v in enumerate(vectors)]
    odd = [(1, None, 1), (2, [], 1), (3, [NAN] + [0.0] * (width - 1), 1), (4, [None] * width, 1), (5, [INFINITE] * width, 1), (6, [1.0] * 3, 1),
           (None, vectors[1], 0), (None, vectors[2], None), (9, vectors[4], 1), (9, vectors[4], 1), (10, [0.5] * width, 2), (11, [-0.5] * width, 2)]
    return [(*r, r[0], "x") for r in rows + odd]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def fit_rows(rows, width=8):
    return [(i, np.array(v, float), label) for i, v, label, *_ in rows if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]


def plain_codes(rows, parts, entries, rounds):
    kept = sorted(fit_rows(rows), key=lambda r: (r[0] is None, r[0] or 0, r[1].tolist()))
    x = np.floor(np.array([v for _, v, _ in kept]) * 256).astype(int).reshape(len(kept), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def nearest():
        away = ((x[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=2), away.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        chosen, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                own = x[chosen[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(axis=0) // len(own)
    chosen, error = nearest()
    by_label = defaultdict(int)
    for (_, _, label), e in zip(kept, error, strict=True):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return [(i, label, "".join(f"{c:02x}" for c in codes), int(e), by_label[label], digest) for (i, _, label), codes, e in zip(kept, chosen, error, strict=True)]


@pytest.mark.parametrize("parts, entries, rounds", [(4, 16, 2), (2, 40, 3), (8, 7, 1), (4, 250, 0)])
def test_codes_equal_a_plain_search(vectors, rows, parts, entries, rounds):
    found = vector_codes.compress(vectors, parts=parts, entries=entries, rounds=rounds)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_codes(rows, parts, entries, rounds), key=str)


def test_trees_cover_their_points():
    rng = np.random.default_rng(1)
    points = rng.integers(-90, 90, size=(3 * 500, 4))
    forest = vector_codes.grow(points, 3)
    assert (forest.points == points[forest.order]).all() and sorted(forest.order) == list(range(1500))
    start, stop, centre, first_child, children = forest.nodes
    for i in range(len(start)):
        away = np.sqrt(((forest.points[start[i]:stop[i]] - forest.points[centre[i]]) ** 2).sum(axis=1))
        assert start[i] <= centre[i] < stop[i] and away.max() <= forest.radius[i] + 1e-9
        if children[i]:
            kids = np.arange(first_child[i], first_child[i] + children[i])
            assert start[kids[0]] == start[i] and stop[kids[-1]] == stop[i] and (stop[kids[:-1]] == start[kids[1:]]).all()
            assert forest.points[centre[i]].tolist() in forest.points[centre[kids]].tolist()


def test_whole_subtrees_are_assigned():
    rng = np.random.default_rng(2)
    centres = np.array([[0, 0], [9000, 0], [0, 9000]])
    points = centres[rng.integers(0, 3, 3000)] + rng.integers(-50, 50, size=(3000, 2))
    ranges = vector_codes.assign(vector_codes.grow(points, 1), centres[None])
    assert len(ranges[0]) < 20 and (ranges[1] - ranges[0]).sum() == 3000


def test_codes_of_no_vectors(vectors):
    assert vector_codes.compress(vectors.where("vec_id = 1 and embedding is null")).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(vectors, parts=3)


def test_whitened_rows_match_a_local_decomposition(vectors, rows):
    kept = fit_rows(rows)
    x = np.floor(np.array([v for _, v, _ in kept]) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variance)[:5]
    want = centred @ axes[:, order] / np.sqrt(variance[order])
    by_row = defaultdict(list)
    for (i, _, _), exact, values in zip(kept, ((n * x - sums) ** 2).sum(axis=1), want, strict=True):
        by_row[i, int(exact)].append(np.abs(values))
    found = whitening.whiten(vectors, components=5, rows_per_block=32).toPandas()
    assert len(found) == 5 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for r in found.itertuples():
        key = (None if math.isnan(r.vec_id) else int(r.vec_id), r.deviation)
        assert min(abs(abs(r.whitened) - v[r.component - 1]) for v in by_row[key]) < 1e-6
        assert abs(r.explained - variance[order[r.component - 1]] / variance.sum()) < 1e-9
    # The same signs for all rows: distances between rows are kept.
    assert np.abs(np.cov(found.pivot_table(index=["vec_id", "deviation"], columns="component", values="whitened").T, bias=True)).max() < 2


def test_whitening_of_flat_and_missing_vectors(spark, vectors):
    assert whitening.whiten(vectors.where("false")).columns == whitening.whiten(vectors).columns
    assert whitening.whiten(vectors.where("vec_id = 10 and label = 2")).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 1.0, -float(i)]) for i in range(20)], "vec_id long, embedding array<double>")
    found = whitening.whiten(flat)
    assert found.agg(F.max("component"), F.max("identity_error")).first()[0] == 1 and found.count() == 20
