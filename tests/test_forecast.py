"""Margin forecasts against a direct fit for every month."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from matchform.config import BASE_FEATURES
from matchform.operators.forecast import first_lines, margin_forecast

SCHEMA = "game_id string, season int, game_date date, away_margin long, spread double, " + ", ".join(f"{c} double" for c in BASE_FEATURES)


def _games(n: int = 240) -> list[tuple]:
    rng = np.random.default_rng(5)
    x = rng.normal(0.5, 0.05, (n, len(BASE_FEATURES)))
    x[:, 3] = 0.3
    x[: n // 2, 4] = 20.0
    days = [dt.date(2020, 11, 1) + dt.timedelta(days=int(d)) for d in rng.integers(0, 150, n)]
    margins = np.rint(80 * (x[:, 0] - x[:, 9]) + rng.normal(0, 5, n))
    return [(f"g{i}", 2020, days[i], int(margins[i]), None, *x[i].tolist()) for i in range(n)]


def _direct(games: list[tuple], penalty: float) -> dict[str, float | None]:
    out = {}
    for g in games:
        past = [p for p in games if p[2] and g[2] and (p[2].year, p[2].month) < (g[2].year, g[2].month)]
        if not past:
            out[g[0]] = None
            continue
        x, y = np.array([p[5:] for p in past]), np.array([p[3] for p in past], float)
        mean, scale = x.mean(0), np.where(np.ptp(x, axis=0) == 0, np.inf, x.std(0))
        z = (x - mean) / scale
        w = np.linalg.solve(z.T @ z + penalty * np.eye(z.shape[1]), z.T @ (y - y.mean()))
        out[g[0]] = float(y.mean() + (np.array(g[5:]) - mean) / scale @ w)
    return out


def test_forecasts_equal_a_direct_fit_per_month(spark):
    games = _games()
    games += [("undated", None, None, 3, None, *games[0][5:])]
    unknown = ("unknown", 2020, dt.date(2021, 1, 5), 3, None, None, *games[0][6:])
    open_game = ("open", 2020, dt.date(2021, 1, 5), None, None, *games[0][5:])
    got = {r.game_id: r.forecast for r in margin_forecast(spark.createDataFrame([*games, unknown, open_game], SCHEMA).repartition(3), 2.0).collect()}
    expected = _direct(games, 2.0)
    assert got.keys() == expected.keys()
    assert {k for k, v in got.items() if v is None} == {k for k, v in expected.items() if v is None}
    assert all(v is None or got[k] == pytest.approx(v, abs=1e-6) for k, v in expected.items())


def test_later_results_change_no_forecast(spark):
    games = _games(120)
    last = max(g[2] for g in games).replace(day=1)
    changed = [(*g[:3], g[3] + 50, *g[4:]) if g[2] >= last else g for g in games]
    before, after = ({r.game_id: r.forecast for r in margin_forecast(spark.createDataFrame(g, SCHEMA)).collect()} for g in (games, changed))
    assert before == pytest.approx(after, abs=1e-9)


def test_no_games_give_no_forecasts(spark):
    assert margin_forecast(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_game_takes_its_first_known_line(spark):
    from matchform.config import LINE_COLUMNS

    schema = "row_no long, game_id string, " + ", ".join(f"{c} double" for c in LINE_COLUMNS)
    rows = [(3, "a", *[7.0] * 12), (2, "a", *[5.0] * 12), (1, "a", *[None] * 12), (4, "b", *[None] * 12), (5, None, *[1.0] * 12)]
    assert {r.game_id: r.spread for r in first_lines(spark.createDataFrame(rows, schema)).collect()} == {"a": 5.0, "b": None}
