"""Forecasting the margin of games from the games before them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BASE_FEATURES, LINE_COLUMNS
from ..session import materialize


def first_lines(odds: DataFrame) -> DataFrame:
    """One betting row per game: in each column, the first value that is not null."""
    known = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("row_no"))).alias(c) for c in LINE_COLUMNS]
    return odds.filter("game_id is not null").groupBy("game_id").agg(*known)


def _monthly_products(games: DataFrame, shift: np.ndarray) -> dict:
    """Per month, the sum over its games of the products of each two of: one, the shifted features, the margin.

    The result holds one small matrix per calendar month, however many games there are.
    """
    width = len(shift) + 2

    def partial(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            month, margin = (batch.column(i).to_numpy() for i in (0, 2))
            x = batch.column(1).flatten().to_numpy().reshape(len(month), -1) - shift
            x = np.column_stack([np.ones(len(month)), x, margin])
            for m in np.unique(month).tolist():
                own = x[month == m]
                sums[m] = sums.get(m, 0) + own.T @ own
        for m, s in sums.items():
            yield pa.record_batch({"month": pa.array([m] * s.size, pa.int32()), "place": pa.array(range(s.size), pa.int32()), "value": s.ravel()})

    rows = games.filter("month is not null").select("month", "features", F.col("away_margin").cast("double"))
    found = rows.mapInArrow(partial, "month int, place int, value double").groupBy("month", "place").agg(F.sum("value").alias("value")).toArrow()
    out: dict[int, np.ndarray] = {}
    for m, place, value in zip(*(c.to_pylist() for c in found.columns)):
        out.setdefault(m, np.zeros(width * width))[place] = value
    return {m: out[m].reshape(width, width) for m in sorted(out)}


def _formula(products: np.ndarray, shift: np.ndarray, penalty: float) -> tuple[float, list[float]]:
    """Intercept and coefficients with the least squared error plus penalty on scaled features."""
    n, means = products[0, 0], products[0, 1:] / products[0, 0]
    spread = products[1:, 1:] - n * np.outer(means, means)
    variance = np.diag(spread)[:-1] / n
    varies = variance > 1e-13 * (shift**2 + means[:-1] ** 2)
    scale = np.sqrt(variance[varies])
    left = spread[:-1, :-1][np.ix_(varies, varies)] / np.outer(scale, scale) + penalty * np.eye(len(scale))
    weights = np.zeros(len(shift))
    weights[varies] = np.linalg.lstsq(left, spread[:-1, -1][varies] / scale)[0] / scale
    return float(means[-1] - weights @ (means[:-1] + shift)), weights.tolist()


def margin_forecast(games: DataFrame, penalty: float = 1.0) -> DataFrame:
    """The away margin of each game as forecast by a linear formula fitted on all games of earlier months.

    ``games`` are matchups with one row per game; those without a margin or with a missing base feature are left out.
    The rows are read once for the sums of every month. Adding these up gives each month the fit on all games before it.
    Games of the first month, or without a date, have no forecast.
    """
    spark = games.sparkSession
    features = [F.col(c).cast("double") for c in BASE_FEATURES]
    month = F.year("game_date") * 12 + F.month("game_date")
    complete = games.dropna(subset=[*BASE_FEATURES, "away_margin"])
    rows = materialize(complete.select("game_id", "season", "game_date", "away_margin", "spread", month.alias("month"), F.array(*features).alias("features")))
    shift = np.array(rows.agg(F.array(*[F.avg(F.col("features")[i]) for i in range(len(features))])).first()[0], dtype=float)
    formulas, so_far = [], None
    for m, products in _monthly_products(rows, np.nan_to_num(shift)).items():
        if so_far is not None:
            formulas.append((m, *_formula(so_far, shift, penalty)))
        so_far = products if so_far is None else so_far + products
    # One row per calendar month.
    fitted = F.broadcast(spark.createDataFrame(formulas, "month int, intercept double, weights array<double>"))
    weighed = F.aggregate(F.zip_with("features", "weights", lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    return rows.join(fitted, "month", "left").select("game_id", "season", "game_date", "away_margin", "spread", (F.col("intercept") + weighed).alias("forecast"))
