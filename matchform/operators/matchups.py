"""Pairing the two clubs of a game, attaching the betting line, and the labelled model rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import EXTENDED_FEATURES, LINE_COLUMNS
from ..functions import labels

GAME_COLUMNS = ["game_id", "season", "game_date"]

# Per-side columns of the published feature matrix: the model features and the schedule,
# venue and score columns the market reports read, in name order.
MATRIX_SIDE_COLUMNS = [
    "avg_fg3", "avg_fg3a", "avg_opp_fg3", "avg_opp_fg3a", "avg_opp_pts", "avg_pts", "avg_win",
    "back_to_back_road", "distance_from_last_game", "drb_pct", "efg_pct", "fg3_pct", "ft_factor",
    "game_number", "high_elevation", "margin", "moved_overnight", "opp_drb_pct", "opp_efg_pct",
    "opp_fg3_pct", "opp_ft_factor", "opp_orb_pct", "opp_tov_pct", "orb_pct", "played_road_last_night",
    "pts", "rest_days", "team", "time_zone_diff", "tov_pct",
]


def matchups(form: DataFrame, odds: DataFrame) -> DataFrame:
    """One row per game and betting row: both clubs' form side by side and the line.

    The home and away rows come from the same game-partitioned input, so pairing them needs
    no further shuffle. Games without a betting row drop out; a game with two betting rows
    appears twice.
    """
    side_cols = [c for c in form.columns if c not in GAME_COLUMNS]

    def side(flag: bool, suffix: str) -> DataFrame:
        part = form.filter(F.col("is_home") == flag)
        return part.select(*GAME_COLUMNS, *[F.col(c).alias(f"{c}_{suffix}") for c in side_cols])

    home = side(True, "home")
    away = side(False, "away").drop("season", "game_date")
    paired = home.join(away, "game_id", "inner").withColumn("away_margin", F.col("margin_away"))
    lines = odds.filter(F.col("game_id").isNotNull()).select("game_id", *LINE_COLUMNS)
    return paired.join(lines, "game_id", "inner")


def feature_matrix(matched: DataFrame, warmup_games: int = 20) -> DataFrame:
    """Matchups where both clubs have played more than ``warmup_games`` games of the season."""
    return matched.filter(
        (F.col("game_number_home") > warmup_games) & (F.col("game_number_away") > warmup_games)
    )


def published_feature_matrix(fm: DataFrame) -> DataFrame:
    """The feature matrix narrowed to its published columns: game, both sides, margin and line."""
    sides = [f"{c}_{side}" for side in ("home", "away") for c in MATRIX_SIDE_COLUMNS]
    return fm.select(*GAME_COLUMNS, *sides, "away_margin", *LINE_COLUMNS)


def labelled(fm: DataFrame) -> DataFrame:
    """Feature-matrix rows with a line and no push, with residual and home-cover label."""
    return (
        fm.filter(F.col("spread").isNotNull() & (F.col("away_margin") != F.col("spread")))
        .withColumns({
            "residual": labels.residual(F.col("away_margin"), F.col("spread")),
            "home_cover": labels.home_cover(F.col("away_margin"), F.col("spread")),
        })
    )


def model_table(fm: DataFrame) -> DataFrame:
    """The labelled model input: 45 features as doubles, margin, spread, residual and label."""
    return labelled(fm).select(
        *GAME_COLUMNS,
        *[F.col(c).cast("double").alias(c) for c in EXTENDED_FEATURES],
        "away_margin", "spread", "residual", "home_cover",
    )


def game_labels(fm: DataFrame) -> DataFrame:
    """Per matchup row: residual, home-cover label (a push covers), push and favourite flags."""
    m, s = F.col("away_margin"), F.col("spread")
    has_line = s.isNotNull()
    return fm.select(
        "game_id", "away_margin", "spread",
        labels.residual(m, s).alias("residual"),
        F.when(has_line, labels.home_cover(m, s, push_covers=True)).alias("home_cover"),
        F.when(has_line, m == s).alias("push"),
        labels.favorite_cover(m, s).alias("favorite_cover"),
    )
