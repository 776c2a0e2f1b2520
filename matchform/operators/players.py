"""Season tables of players, and checks of their points against recorded scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import STATS
from ..functions import text


def player_season_totals(player_games: DataFrame) -> DataFrame:
    """Games, starts, playing time, summed statistics and shooting of each player per season and club.

    Rows are first summed per game, so a game counts once however many rows it has. Club lines (``Team``) are left out.
    """
    key = ["season", "team", "name_key"]
    rows = player_games.withColumn("name_key", text.name_key(F.col("name"))).filter("name_key is distinct from 'team'")
    counts = ["seconds_played", *STATS]
    games = rows.groupBy(*key, "game_id").agg(
        F.bool_or(F.col("seconds_played") > 0).alias("played"), F.bool_or("started").alias("started"), *[F.sum(c).alias(c) for c in counts]
    )
    out = games.groupBy(*key).agg(F.count_if("played").alias("games"), F.count_if("started").alias("starts"), *[F.sum(c).alias(c) for c in counts])
    return out.select(
        *key, "games", "starts", *counts,
        F.try_divide(F.col("pts").cast("double"), F.col("games")).alias("ppg"),
        F.try_divide(F.col("fg") + 0.5 * F.col("fg3"), F.col("fga")).alias("efg_pct"),
    )


def absent_players(player_games: DataFrame) -> DataFrame:
    """Per club game: players of the club's earlier games of the season who do not play in it, and their share of time and points.

    Absent players are counted as all who have played so far less those who play again, so no game is compared with its
    earlier games: one running sum per player and one per club are enough, after a single shuffle by season and club. Games
    without a date have no order; nobody is absent from them, and they count for no other game.
    """
    game, club = ["game_id", "team"], ["season", "team"]
    counts = F.col("game_date").isNotNull() & ~F.col("name_key").eqNullSafe(F.lit("team"))
    of_game = Window.partitionBy(*game)
    lines = (
        player_games.groupBy(*game, text.name_key(F.col("name")).alias("name_key"))
        .agg(F.max("season").alias("season"), F.max("game_date").alias("game_date"), F.sum("seconds_played").alias("seconds"), F.sum("pts").alias("pts"))
        .withColumns({c: F.max(c).over(of_game) for c in ("season", "game_date")})
        .withColumns({c: F.when(counts, F.coalesce(c, F.lit(0))).otherwise(0) for c in ("seconds", "pts")})
        .repartition(*club)
    )

    def so_far(column: str, *keys: str):
        earlier = Window.partitionBy(*club, *keys).orderBy("game_date", "game_id").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    lines = lines.withColumns({"old_seconds": so_far("seconds", "name_key"), "old_pts": so_far("pts", "name_key")})
    plays, known = F.col("seconds") > 0, F.col("old_seconds") > 0
    games = lines.groupBy(*club, "game_date", "game_id").agg(
        F.sum("seconds").alias("seconds"), F.sum("pts").alias("pts"),
        F.count_if(plays & ~known).alias("new"), F.count_if(plays & known).alias("back"),
        *[F.sum(F.when(plays & known, F.col(c)).otherwise(0)).alias(f"back_{c}") for c in ("old_seconds", "old_pts")],
        # Points from before a player's first minute count once the player has played.
        F.sum(F.when(known, F.col("pts")).when(plays, F.col("old_pts") + F.col("pts")).otherwise(0)).alias("known_pts"),
    )
    return games.select(
        "season", "game_date", *game, (so_far("new") - F.col("back")).alias("absent_players"),
        F.try_divide(so_far("seconds") - F.col("back_old_seconds"), so_far("seconds")).alias("time_share"),
        F.try_divide(so_far("known_pts") - F.col("back_old_pts"), so_far("pts")).alias("pts_share"),
    )


def score_reconciliation(team_games: DataFrame, odds: DataFrame) -> DataFrame:
    """Club games whose summed points, recorded score and betting-export score are not all equal.

    ``team_games`` has the columns for checks too: of all recorded scores the highest counts. Of repeated betting rows, the
    first with a score does. Unknown scores are ignored, and so are recorded ones without a game or club.
    """
    sides = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("row_no"))).alias(c) for c in ("home_score", "away_score")]
    export = odds.filter("game_id is not null").groupBy("game_id").agg(*sides)
    known = [F.col(c) for c in ("summed_pts", "recorded_score", "odds_score")]
    named = F.col("game_id").isNotNull() & F.col("team").isNotNull()
    return (
        team_games.join(export, "game_id", "left")
        .select(
            "game_id", "team", "season", F.col("pts").alias("summed_pts"), F.when(named, F.col("recorded_score")).alias("recorded_score"),
            F.when(F.col("is_home"), F.col("home_score")).otherwise(F.col("away_score")).alias("odds_score"),
            F.when(named, F.col("lines_without_points")).otherwise(0).cast("long").alias("lines_without_points"),
        )
        .filter(F.greatest(*known) > F.least(*known))
    )
