"""Model preparation and classifiers against NumPy, planted signals and pure noise.

The feature rows are random numbers made up for the test.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from matchform.ml import  prepare

N, WIDTH = 360, 4


def make_rows(spark, planted: bool, seed: int = 3, n: int = N):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, WIDTH)) * np.array([1.0, 2.0, 0.5, 3.0]) + np.array([5.0, -1.0, 0.0, 2.0])
    if planted:
        y = (x[:, 0] - 5.0 + 0.5 * (x[:, 1] + 1.0) > 0).astype(float)
    else:
        y = rng.integers(0, 2, size=n).astype(float)
    day0 = dt.date(2024, 11, 1)
    rows = [(f"g{i:04d}", 2024 + i % 2, day0 + dt.timedelta(days=int(i // 7)), f"g{i:04d}#1",
             [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "game_id string, season int, game_date date, row_key string, "
                                     "features array<double>, label double")
    return df, x, y


@pytest.fixture(scope="module")
def planted(spark):
    df, x, y = make_rows(spark, planted=True)
    return prepare.stratified_folds(prepare.standardize(df)).cache(), x, y


def test_standardize_matches_numpy(spark, planted):
    df, x, _ = planted
    got = np.array([r.features for r in df.orderBy("game_id").collect()])
    want = (x - x.mean(axis=0)) / x.std(axis=0)
    assert np.allclose(got, want, atol=1e-9)


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([([1.0, float(i)],) for i in range(5)], "features array<double>")
    got = [r.features[0] for r in prepare.standardize(df).collect()]
    assert got == [0.0] * 5


def test_stratified_folds_are_consecutive_and_balanced(planted):
    df, _, _ = planted
    rows = df.select("season", "label", "game_date", "game_id", "fold").collect()
    for season in (2024, 2025):
        for label in (0.0, 1.0):
            group = sorted((r.game_date, r.game_id, r.fold) for r in rows if r.season == season and r.label == label)
            folds = [f for *_, f in group]
            assert folds == sorted(folds)
            sizes = [folds.count(f) for f in range(6)]
            assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_pca_variance_matches_numpy(spark, planted):
    df, _, _ = planted
    z = np.array([r.features for r in df.collect()])
    eig = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    got = [tuple(r) for r in prepare.pca_variance(df, WIDTH).orderBy("component").collect()]
    assert [c for c, _, _ in got] == [1, 2, 3, 4]
    assert np.allclose([s for _, s, _ in got], eig / eig.sum(), atol=1e-8)
    assert got[-1][2] == pytest.approx(1.0)


def test_pca_scores_match_numpy_up_to_sign(spark, planted):
    df, _, _ = planted
    ordered = df.orderBy("game_id")
    z = np.array([r.features for r in ordered.collect()])
    _, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    want = z @ vecs[:, ::-1][:, :2]
    got = np.array([r.scores for r in prepare.pca_project(ordered, 2).orderBy("game_id").collect()])
    for k in range(2):
        assert np.allclose(np.abs(got[:, k]), np.abs(want[:, k]), atol=1e-8)


def brute_force_knn(df, k, metric, weights):
    rows = sorted(df.select("game_id", "fold", "label", "features").collect(), key=lambda r: r.game_id)
    out = {}
    for q in rows:
        cands = []
        for t in rows:
            if t.fold == q.fold:
                continue
            d = np.abs(np.subtract(q.features, t.features))
            dist = d.sum() if metric == "manhattan" else float(np.sqrt((d * d).sum()))
            cands.append((dist, t.game_id, t.label))
        top = sorted(cands)[:k]
        if weights == "uniform":
            w1 = sum(1 for _, _, lab in top if lab == 1.0)
            w0 = k - w1
        elif any(d == 0 for d, _, _ in top):
            w1 = sum(1 for d, _, lab in top if d == 0 and lab == 1.0)
            w0 = sum(1 for d, _, lab in top if d == 0 and lab == 0.0)
        else:
            w1 = sum(1 / d for d, _, lab in top if lab == 1.0)
            w0 = sum(1 / d for d, _, lab in top if lab == 0.0)
        out[q.game_id] = 1.0 if w1 > w0 else 0.0
    return out
