"""Model features of games that are yet to be played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BASE_FEATURES, BASE_SIDE_FEATURES, OPP_STATS, STATS
from ..functions import text
from ..functions.ratios import ratio_columns


def upcoming_features(team_games: DataFrame, odds: DataFrame) -> DataFrame:
    """Both clubs' form so far for each betting row dated after the last known game.

    Form covers all of a club's known games of the season, so it is one small row per club and season.
    """
    drb = {"drb": F.col("trb") - F.col("orb"), "opp_drb": F.col("opp_trb") - F.col("opp_orb")}
    means = [F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in (*STATS, *OPP_STATS, *drb)]
    form = team_games.withColumns(drb).groupBy("season", "team").agg(F.count("*").alias("games"), *means).withColumns(ratio_columns())
    last_day = team_games.agg(F.max("game_date")).scalar()
    rows = odds.filter(F.col("game_id").isNotNull() & (F.col("game_date") > last_day)).withColumn("season", text.season_of(F.col("game_date")))
    for side in ("home", "away"):
        own = form.select("season", F.col("team").alias(f"{side}_team"), *[F.col(c).alias(f"{c}_{side}") for c in ("games", *BASE_SIDE_FEATURES)])
        rows = rows.join(own, ["season", f"{side}_team"], "left")
    return rows.select(
        "row_no", "game_id", "season", "game_date", "home_team", "away_team",
        *[F.coalesce(f"games_{side}", F.lit(0)).cast("long").alias(f"games_{side}") for side in ("home", "away")],
        *[f"{c}_{side}" for side in ("home", "away") for c in BASE_SIDE_FEATURES], "spread",
    )


def picks(games: DataFrame, odds: DataFrame, rows: DataFrame, chosen: tuple[str, dict] | None) -> DataFrame:
    """``home`` or ``away`` for each upcoming game by the ``chosen`` model and setting, refitted on all past ``rows``.

    ``pick`` is null where a feature is missing or there are no past rows. ``covered`` is the side that covered by the
    scores of the betting row, null if that is unknown or a push; it never enters the pick.
    """
    from ..ml import search

    complete = F.greatest(*[F.col(c).isNull() for c in BASE_FEATURES]) == F.lit(False)
    new = games.select("row_no", "game_id", "spread", F.when(complete, F.array(*BASE_FEATURES)).alias("features"))
    judged = search.refit(rows, *chosen)(new) if chosen else new.withColumn("prediction", F.lit(None).cast("double"))
    margin = F.col("away_score") - F.col("home_score")
    return judged.join(odds.select("row_no", "home_score", "away_score"), "row_no", "left").select(
        "row_no", "game_id", F.lit(chosen and chosen[0]).cast("string").alias("model"),
        F.when(F.col("prediction") == 1, "home").when(F.col("prediction") == 0, "away").alias("pick"),
        F.when(margin < F.col("spread"), "home").when(margin > F.col("spread"), "away").alias("covered"),
    )
