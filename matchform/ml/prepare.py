"""From the model table to scaled feature arrays, folds and principal components.

Statistics (means, deviations, covariance) are computed in one distributed pass each and
only the small results (one number per feature, or a features-by-features matrix) reach the
driver. Rows never leave the executors.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import FEATURE_SETS

N_FOLDS = 6


def assemble_features(model: DataFrame, feature_set: str = "extended") -> DataFrame:
    """One feature array per model row in model-table column order, rows with a null dropped.

    ``label`` is 1.0 when the home club covered. ``game_date`` is kept for fold assignment.
    """
    cols = FEATURE_SETS[feature_set]
    complete = model.filter(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))
    # A game with two betting rows appears twice; row_key tells the copies apart.
    copies = Window.partitionBy("game_id").orderBy("spread", "away_margin")
    return complete.select(
        "game_id", "season", "game_date",
        F.concat_ws("#", "game_id", F.row_number().over(copies).cast("string")).alias("row_key"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
        F.when(F.col("home_cover"), 1.0).otherwise(0.0).alias("label"),
    )


def feature_moments(rows: DataFrame, width: int) -> tuple[list[float], list[float]]:
    """Per-feature mean and population standard deviation, in one aggregation."""
    aggs = []
    for i in range(width):
        x = F.col("features")[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    r = rows.agg(*aggs).first()
    return [r[f"m{i}"] for i in range(width)], [r[f"s{i}"] for i in range(width)]


def standardize(rows: DataFrame, width: int | None = None) -> DataFrame:
    """Scales each feature to zero mean and unit population deviation; constant features give 0."""
    if width is None:
        first = rows.select("features").first()
        if first is None:
            return rows
        width = len(first[0])
    means, sds = feature_moments(rows, width)
    return scale_with(rows, means, sds)


def scale_with(rows: DataFrame, means: list[float], sds: list[float]) -> DataFrame:
    """Scales features with given means and deviations (for instance those of training rows only)."""
    m = F.array(*[F.lit(float(v or 0.0)) for v in means])
    s = F.array(*[F.lit(float(v or 0.0)) for v in sds])
    z = F.transform("features", lambda x, i: F.when(s[i] > 0, (x - m[i]) / s[i]).otherwise(F.lit(0.0)))
    return rows.withColumn("features", z)


def stratified_folds(rows: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Assigns each row to one of ``n_folds`` consecutive groups per season and label.

    Rows of a (season, label) group, ordered by game date then id, are cut into ``n_folds``
    consecutive groups whose sizes differ by at most one, larger groups first. Positions are
    computed without a window over the whole group: rows are counted per day, a running total
    over days (one row per day) gives each day's offset, and a window over one day's rows
    gives the position inside it.
    """
    per_day = rows.groupBy("season", "label", "game_date").agg(F.count(F.lit(1)).alias("_day_n"))
    days = Window.partitionBy("season", "label").orderBy("game_date")
    offsets = per_day.withColumns({
        "_offset": F.coalesce(F.sum("_day_n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_n": F.sum("_day_n").over(Window.partitionBy("season", "label")),
    })
    in_day = Window.partitionBy("season", "label", "game_date").orderBy("game_id", "row_key")
    pos = rows.join(offsets, ["season", "label", "game_date"]).withColumn(
        "_pos", F.col("_offset") + F.row_number().over(in_day) - 1
    )
    q = F.floor(F.col("_n") / n_folds)
    r = F.col("_n") % n_folds
    big = r * (q + 1)
    fold = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (q + 1))).otherwise(
        r + F.floor((F.col("_pos") - big) / q)
    )
    return pos.withColumn("fold", fold.cast("int")).drop("_day_n", "_offset", "_n", "_pos")


def fit_pca(rows: DataFrame, k: int):
    """Principal components of the feature arrays (covariance computed distributedly)."""
    vec = rows.select(array_to_vector("features").alias("v"))
    return PCA(k=k, inputCol="v", outputCol="p").fit(vec)


def pca_variance(rows: DataFrame, width: int) -> DataFrame:
    """Share of variance per component, in decreasing order, and the running total."""
    spark = rows.sparkSession
    shares = [float(v) for v in fit_pca(rows, width).explainedVariance.toArray()]
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(shares)], "component int, share double")
    w = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("cumulative", F.sum("share").over(w))


def pca_project(rows: DataFrame, k: int = 25, keep: tuple[str, ...] = ("game_id",)) -> DataFrame:
    """Each row's scores on the leading ``k`` components (fixed up to sign per component)."""
    model = fit_pca(rows, k)
    pc = model.pc.toArray()
    comps = [F.array(*[F.lit(float(pc[j, c])) for j in range(pc.shape[0])]) for c in range(k)]
    scores = F.array(*[
        F.aggregate(F.zip_with("features", comp, lambda x, w: x * w), F.lit(0.0), lambda acc, v: acc + v)
        for comp in comps
    ])
    return rows.select(*keep, scores.alias("scores"), *[c for c in rows.columns if c not in (*keep, "features")])
