"""Player rows summed to club rows, with the opponent's totals beside each club's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import STATS, TEAM_GAME_COLUMNS

#: Columns of player rows that a club's sums need, and the name, which tells sources apart.
SUMMED_COLUMNS = ["season", "game_date", "game_id", "team", "opponent", "name", "is_home", "win", *STATS]
#: What checks of scores need besides, added by ``with_checks``: the score on a row, and how many rows lack points.
CHECK_COLUMNS = ["recorded_score", "lines_without_points"]


def with_checks(player_games: DataFrame) -> DataFrame:
    """The player rows' columns for club sums, with ``CHECK_COLUMNS``."""
    open_points = (F.col("seconds_played") > 0) & F.col("pts").isNull()
    return player_games.withColumns({
        "recorded_score": F.col("team_score"), "lines_without_points": F.coalesce(open_points, F.lit(False)).cast("long"),
    }).drop("team_score", "seconds_played")


def _club_sums(checks: bool = False) -> list[Column]:
    """A club's values from its player rows, or from rows that hold these values for some of its players."""
    return [
        *([F.max("recorded_score").alias("recorded_score"), F.sum("lines_without_points").alias("lines_without_points")] if checks else []),
        F.max("season").alias("season"),
        F.max("game_date").alias("game_date"),
        F.max("opponent").alias("opponent"),
        F.bool_or("is_home").alias("is_home"),
        F.bool_or("win").alias("win"),
        *[F.sum(s).alias(s) for s in STATS],
    ]


def summed_in_place(player_games: DataFrame, together: list[str], shared: DataFrame, checks: bool = False) -> DataFrame:
    """Player rows summed per game and club before they are moved, for ``team_games`` to sum further.

    Rows with equal ``together`` columns, which are never null, lie in one partition and stay there. Games in ``shared``
    (distinct ``together`` values) have players in another source too. They keep one row per player name, so that the
    sources can still be compared; in other games ``name`` is null. With ``checks``, ``CHECK_COLUMNS`` are kept as well.
    """
    marked = player_games.join(shared.withColumn("_shared", F.lit(True)), together, "left")
    named = marked.withColumn("name", F.when(F.col("_shared"), F.col("name")))
    return named.groupBy(*together, "game_id", "team", "name").agg(*_club_sums(checks)).drop(*together)


def team_games(player_games: DataFrame, state: list[str] | None = None, checks: bool = False) -> DataFrame:
    """One row per game and club: summed counts, flags, and the other club's sums as ``opp_``.

    With columns ``state``, which come first, each state of a game is summed like a game of its own. With ``checks``,
    ``CHECK_COLUMNS`` come last.

    Partial sums are combined map-side. The opponent values come from a window over the game's
    two club rows instead of a self-join: ordered by club, each row's opponent value is the one
    after it or the one before it, whichever exists.
    """
    state = state or []
    clubs = player_games.groupBy("game_id", *state, "team").agg(*_club_sums(checks))
    rows = Window.partitionBy("game_id", *state)
    game = rows.orderBy("team")
    opp = {f"opp_{s}": F.coalesce(F.lead(s).over(game), F.lag(s).over(game)) for s in STATS}
    # lead/lag return null past the partition edge, so with two clubs exactly one of them is
    # the other club's value; a null there means the other club's sum itself is null.
    other_exists = F.count(F.lit(1)).over(rows) > 1
    opp = {k: F.when(other_exists, v) for k, v in opp.items()}
    return clubs.withColumns(opp).select(*state, *TEAM_GAME_COLUMNS, *(CHECK_COLUMNS if checks else []))


def game_totals(team_games: DataFrame) -> DataFrame:
    """Both clubs' sums per game, the home and away club, and the home margin."""
    return team_games.groupBy("game_id").agg(
        F.max(F.when(F.col("is_home"), F.col("team"))).alias("home_team"),
        F.max(F.when(~F.col("is_home"), F.col("team"))).alias("away_team"),
        *[F.sum(s).alias(s) for s in STATS],
        (F.max(F.when(F.col("is_home"), F.col("pts"))) - F.max(F.when(~F.col("is_home"), F.col("pts")))).alias("margin"),
    )
