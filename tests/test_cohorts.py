"""Nearest-centre assignment and the exact silhouette against brute force."""

import numpy as np
import pytest

from lendscope.operators import cohorts, silhouettes

FEATURES = ["a", "b"]


def brute_silhouette(x, labels):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = np.zeros(n)
    for i in range(n):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        m = max(a, b)
        s[i] = 0 if m == 0 else (b - a) / m
    return s.mean()


def test_silhouette_matches_pairwise_definition(spark):
    rng = np.random.default_rng(5)
    grid = np.array([[0.0, 0.0], [0.5, 0.1], [1.0, 1.0], [1.2, 0.9], [-0.4, 0.3]])
    x = grid[rng.integers(0, len(grid), size=150)]  # repeated vectors, like WoE grids
    labels = (x[:, 0] > 0.7).astype(int) + (x[:, 1] > 0.2).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, labels)],
                               "a double, b double, cohort int")
    got = cohorts.silhouette(df, FEATURES).first()
    assert abs(got.silhouette - brute_silhouette(x, labels)) < 1e-9
    assert got.n_borrowers == 150 and got.n_cohorts == len(set(labels))


@pytest.mark.parametrize("block", [7, 64])
def test_blocks_of_points_give_the_pairwise_silhouettes(spark, monkeypatch, block):
    monkeypatch.setattr(silhouettes, "BLOCK_POINTS", block)  # many blocks, some of them empty
    rng = np.random.default_rng(8)
    x = rng.normal(size=(150, 2)).round(1)
    x = np.vstack([x, x[:20], x[:20]])
    one, two = (x[:, 0] > 0).astype(int) * 5, np.arange(len(x)) % 3 - 1
    two[7] = 9  # alone in its cohort
    df = spark.createDataFrame([(float(a), float(b), int(c), int(d), 1) for (a, b), c, d in zip(x, one, two)],
                               "a double, b double, one int, two int, single int")
    got = silhouettes.silhouettes(df, FEATURES, ["one", "single", "two"])
    assert [g[1:] for g in got] == [(190, 2), (190, 1), (190, 4)] and got[1][0] is None
    assert abs(got[0][0] - brute_silhouette(x, one)) < 1e-9
    assert abs(got[2][0] - brute_silhouette(x, two)) < 1e-9


def test_no_points_have_no_silhouette(spark):
    df = spark.createDataFrame([], "a double, b double, cohort int")
    assert tuple(cohorts.silhouette(df, FEATURES).first()) == (None, 0, 0)


def test_single_cohort_gives_null(spark):
    df = spark.createDataFrame([(0.0, 1.0, 0), (1.0, 1.0, 0)], "a double, b double, cohort int")
    assert cohorts.silhouette(df, FEATURES).first().silhouette is None


def test_assignment_ties_go_to_the_smaller_cohort(spark):
    centres = {2: [1.0, 0.0], 1: [-1.0, 0.0], 3: [5.0, 5.0]}
    df = spark.createDataFrame([(0.0, 0.0), (0.9, 0.0), (4.0, 4.0)], "a double, b double")
    out = [r.cohort for r in cohorts.assign_cohort(df, centres, FEATURES).collect()]
    assert out == [1, 2, 3]


def test_kmeans_recovers_planted_groups(spark):
    rng = np.random.default_rng(2)
    centres = np.array([[0.0, 0.0], [3.0, 3.0], [0.0, 3.0]])
    pts = np.vstack([c + rng.normal(scale=0.1, size=(40, 2)) for c in centres])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "a double, b double")
    fitted, cost = cohorts.fit_kmeans(df, 3, FEATURES, restarts=3, seed=42)
    got = np.array(list(fitted.values()))
    for c in centres:
        assert np.min(np.abs(got - c).max(axis=1)) < 0.1
    assert list(fitted) == [0, 1, 2]
    assert [list(v) for v in fitted.values()] == sorted(list(v) for v in fitted.values())
    assert cost > 0


def test_same_points_in_another_order_give_the_same_centres(spark):
    rng = np.random.default_rng(3)
    pts = [tuple(map(float, p)) for p in rng.normal(size=(300, 2)).round(1)]
    fits = [cohorts.fit_kmeans(spark.createDataFrame(p, "a double, b double").repartition(n), 4, FEATURES, 2, 7)
            for p, n in ((pts, 3), (pts[::-1], 5))]
    assert fits[0] == fits[1]


def test_select_k_finds_the_planted_number_of_groups(spark):
    rng = np.random.default_rng(4)
    centres = np.array([[0.0, 0.0], [4.0, 4.0], [0.0, 4.0]])
    pts = np.vstack([c + rng.normal(scale=0.05, size=(30, 2)) for c in centres])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "a double, b double")
    table, chosen = cohorts.select_k(df, range(2, 6), FEATURES, restarts=2, seed=1)
    rows = {r.k: r for r in table.collect()}
    assert [k for k, r in rows.items() if r.chosen] == [3] and len(chosen) == 3
    assert all(-1 <= r.silhouette <= 1 for r in rows.values())
