"""Schedule, rest, travel, time-zone and venue features, and season-to-date form.

Everything a club row needs from the club's earlier games comes from one window,
partitioned by (season, team) and ordered by (game_date, game_id): one shuffle serves rest
days, previous venue, game number and all running means. Dimension lookups (clubs, cities,
city-pair distances) are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import FORM_SOURCES, TEAM_GAME_COLUMNS
from ..functions import text
from ..functions.ratios import ratio_columns
from ..sources.routing import both_directions

CONTEXT_COLUMNS = [
    *TEAM_GAME_COLUMNS,
    "game_city", "team_city", "last_city", "game_number", "rest_days", "opp_rest_days", "game_hour",
    "game_zone", "team_zone", "last_time_zone", "time_zone_diff", "time_zone_change",
    "margin", "total_pts", "drb", "opp_drb", "distance_from_home", "distance_from_last_game",
    "played_yesterday", "moved_overnight", "back_to_back_road", "played_road_last_night", "high_elevation",
]

FORM_COLUMNS = [f"avg_{c}" for c in FORM_SOURCES]

# Venues above this elevation (metres) count as high.
HIGH_ELEVATION_M = 1000


def club_window() -> Window:
    return Window.partitionBy("season", "team").orderBy("game_date", "game_id")


def game_hours(odds: DataFrame) -> DataFrame:
    """Tip-off hour per game, from the game's first export row."""
    return (
        odds.filter(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(F.min_by("game_hour", "row_no").alias("game_hour"))
    )


def _schedule(team_games: DataFrame, teams: DataFrame, cities: DataFrame, dist: DataFrame,
              odds: DataFrame, with_form: bool, include_current: bool) -> DataFrame:
    clubs = teams.select("team", "city")
    places = cities.select("city", "zone", "elevation_m")
    pairs = both_directions(dist)

    rows = (
        team_games.join(game_hours(odds), "game_id", "left")
        .withColumn("_home", text.game_id_part(F.col("game_id"), 2))
        .join(clubs.select(F.col("team").alias("_home"), F.col("city").alias("game_city")), "_home", "left")
        .join(clubs.select("team", F.col("city").alias("team_city")), "team", "left")
        .join(places.select(F.col("city").alias("game_city"), F.col("zone").alias("_gz"), "elevation_m"), "game_city", "left")
        .join(places.select(F.col("city").alias("team_city"), F.col("zone").alias("_tz")), "team_city", "left")
        .withColumns({
            "game_zone": F.coalesce("_gz", F.lit(0)),
            "team_zone": F.coalesce("_tz", F.lit(0)),
            "margin": F.col("pts") - F.col("opp_pts"),
            "total_pts": F.col("pts") + F.col("opp_pts"),
            "drb": F.col("trb") - F.col("orb"),
            "opp_drb": F.col("opp_trb") - F.col("opp_orb"),
        })
    )
    w = club_window()
    cols = {
        "game_number": F.row_number().over(w),
        "rest_days": F.datediff("game_date", F.lag("game_date").over(w)),
        "last_city": F.lag("game_city").over(w),
        "last_time_zone": F.lag("game_zone").over(w),
    }
    if with_form:
        end = Window.currentRow if include_current else -1
        frame = w.rowsBetween(Window.unboundedPreceding, end)
        for c in FORM_SOURCES:
            cols[f"avg_{c}"] = F.avg(F.col(c).cast("double")).over(frame)
    rows = rows.withColumns(cols)

    played_yesterday = F.coalesce(F.col("rest_days") == 1, F.lit(False))
    moved = played_yesterday & (F.col("last_city") != F.col("game_city"))
    rows = (
        rows.join(pairs.select(F.col("city_a").alias("game_city"), F.col("city_b").alias("team_city"),
                               F.col("distance_km").alias("_dh")), ["game_city", "team_city"], "left")
        .join(pairs.select(F.col("city_a").alias("game_city"), F.col("city_b").alias("last_city"),
                           F.col("distance_km").alias("_dl")), ["game_city", "last_city"], "left")
        .withColumns({
            "time_zone_diff": F.col("game_zone") - F.col("team_zone"),
            "time_zone_change": F.col("game_zone") - F.col("last_time_zone"),
            "distance_from_home": F.when(F.col("game_city") == F.col("team_city"), F.lit(0.0)).otherwise(F.col("_dh")),
            "distance_from_last_game": F.when(F.col("last_city").isNull(), F.lit(None).cast("double"))
            .when(F.col("game_city") == F.col("last_city"), F.lit(0.0)).otherwise(F.col("_dl")),
            "played_yesterday": played_yesterday,
            "moved_overnight": moved,
            "back_to_back_road": moved & (F.col("last_city") != F.col("team_city")) & (F.col("game_city") != F.col("team_city")),
            "played_road_last_night": played_yesterday & (F.col("last_city") != F.col("team_city")),
            "high_elevation": F.col("elevation_m") > HIGH_ELEVATION_M,
        })
    )
    return rows


def with_opponent_rest(rows: DataFrame) -> DataFrame:
    """Adds ``opp_rest_days``: the other club's rest in the same game (a two-row game window)."""
    game = Window.partitionBy("game_id").orderBy("team")
    other = F.coalesce(F.lead("rest_days").over(game), F.lag("rest_days").over(game))
    return rows.withColumn("opp_rest_days", other)


def team_context(team_games: DataFrame, teams: DataFrame, cities: DataFrame, dist: DataFrame,
                 odds: DataFrame) -> DataFrame:
    """Each club game with its schedule, travel, zone and venue features (earlier games only)."""
    rows = _schedule(team_games, teams, cities, dist, odds, with_form=False, include_current=False)
    return with_opponent_rest(rows).select(*CONTEXT_COLUMNS)


def team_form(team_games: DataFrame, teams: DataFrame, cities: DataFrame, dist: DataFrame,
              odds: DataFrame, include_current: bool = False, max_games: int | None = 81) -> DataFrame:
    """Club context plus season-to-date means and efficiency ratios.

    Means cover the club's earlier games of the season only; ``include_current`` adds the
    game itself, which leaks its result into its own features and exists for comparison.
    Games after ``max_games`` (the regular season's length) are dropped after the means.
    """
    rows = _schedule(team_games, teams, cities, dist, odds, with_form=True, include_current=include_current)
    rows = with_opponent_rest(rows.withColumns(ratio_columns()))
    if max_games is not None:
        rows = rows.filter(F.col("game_number") <= max_games)
    return rows.select(*CONTEXT_COLUMNS, *FORM_COLUMNS, *ratio_columns().keys())
