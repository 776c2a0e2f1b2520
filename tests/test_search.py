"""Fits of many settings together, spaces fitted inside folds, refitted models, and picks of upcoming games."""

from __future__ import annotations

import numpy as np
import pytest

from matchform.config import BASE_FEATURES
from matchform.operators.upcoming import picks
from matchform.plans import jobs
from matchform.session import materialize

WIDTH = len(BASE_FEATURES)
SETTINGS = {
    "logistic": {"C": 10.0, "penalty": "l1", "fit_intercept": True},
    "tree": {"criterion": "gini", "max_features": 8, "max_depth": 6, "min_split": 4, "min_leaf": 3},
    "neighbours": {"k": 9, "weights": "distance", "metric": "euclidean"},
    "forest": {"n_trees": 90, "criterion": "gini", "max_features": 7, "max_depth": 5, "min_split": 3},
    "svm": {"C": 7.0, "kernel": "poly", "degree": 1},
}


def _points(n: int, seed: int, sharp: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Unscaled features and a label: the sign of the first scaled feature."""
    rng = np.random.default_rng(seed)
    z = rng.normal(size=(n, WIDTH)) * np.r_[1.0, np.full(WIDTH - 1, 0.3)]
    z[:, 0] += sharp * np.sign(z[:, 0])
    return z * np.linspace(0.1, 30, WIDTH) + np.linspace(-50, 50, WIDTH), (z[:, 0] > 0).astype(float)


@pytest.fixture(scope="module")
def rows(spark):
    x, y = _points(1200, 1)
    data = [(f"g{i}", f"g{i}#1", i % 6, x[i].tolist(), float(y[i])) for i in range(len(x))]
    return materialize(spark.createDataFrame(data, "game_id string, row_key string, fold int, features array<double>, label double").coalesce(2))


def test_scores_of_upcoming_games_never_change_a_pick(spark, rows):
    x, y = _points(60, 3, sharp=0.5)
    games = spark.createDataFrame([(i, f"g{i}", -3.5 if i else None, *map(float, x[i])) for i in range(60)], f"row_no long, game_id string, spread double, {', '.join(f'{c} double' for c in BASE_FEATURES)}")
    odds = "row_no long, home_score int, away_score int"
    first = picks(games, spark.createDataFrame([(i, 100, 90) for i in range(59)], odds), rows, ("logistic", SETTINGS["logistic"])).collect()
    other = picks(games, spark.createDataFrame([(i, 90, 100) for i in range(60)], odds), rows, ("logistic", SETTINGS["logistic"])).collect()
    assert {r.row_no: r.pick for r in first} == {r.row_no: r.pick for r in other} == {i: "home" if y[i] else "away" for i in range(60)}
    assert {r.row_no: r.covered for r in first} == {i: "home" if 0 < i < 59 else None for i in range(60)}
    assert {r.covered for r in other if r.row_no} == {"away"}
    assert {r.pick for r in picks(games, spark.createDataFrame([], odds), rows, None).collect()} == {None}


def test_repeated_searches_on_both_kinds_of_features(spark, data_root):
    got = jobs.repeated_search(spark, f"{data_root}/sf0.001", [("logistic", 2, None), ("svm", 1, 25)]).collect()
    assert [(r.model, r.features, r.searches) for r in got] == [("logistic", "scaled", 2), ("svm", "components", 1)]
    assert all(0.3 < r.mean_best_score < 1 for r in got)
