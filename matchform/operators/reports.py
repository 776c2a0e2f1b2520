"""Season reports over club games and their context."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _league(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    return team_games.join(teams.select("team", "league"), "team")


def season_standings(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Final table per league and season: record, scoring, effective shooting and rank.

    Ties in win share share the smallest rank (1, 1, 3). The rank window holds one league
    season's clubs, a few dozen rows.
    """
    g = _league(team_games, teams).groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("win").alias("wins"),
        F.avg("pts").alias("ppg"),
        F.avg("opp_pts").alias("opp_ppg"),
        F.sum("fg").alias("_fg"), F.sum("fg3").alias("_fg3"), F.sum("fga").alias("_fga"),
    )
    g = g.withColumns({
        "win_pct": F.try_divide(F.col("wins").cast("double"), F.col("games").cast("double")),
        "efg_pct": F.try_divide(F.col("_fg") + 0.5 * F.col("_fg3"), F.col("_fga").cast("double")),
    })
    w = Window.partitionBy("league", "season").orderBy(F.col("win_pct").desc())
    return g.withColumn("rank", F.rank().over(w).cast("int")).select(
        "league", "season", "team", "games", "wins", "win_pct", "ppg", "opp_ppg", "efg_pct", "rank"
    )


def season_overview(team_games: DataFrame, teams: DataFrame, odds: DataFrame) -> DataFrame:
    """Per league and season: games, clubs, mean points, home win share and line coverage."""
    lined = odds.filter(F.col("game_id").isNotNull()).select("game_id").distinct().withColumn("_line", F.lit(1))
    rows = _league(team_games, teams).join(lined, "game_id", "left")
    g = rows.groupBy("league", "season").agg(
        F.count_distinct("game_id").alias("games"),
        F.count_distinct("team").alias("clubs"),
        F.avg("pts").alias("mean_points"),
        F.try_divide(F.count_if(F.col("is_home") & F.col("win")).cast("double"),
                     F.count_if("is_home").cast("double")).alias("home_win_share"),
        F.count_distinct(F.when(F.col("_line").isNotNull(), F.col("game_id"))).alias("_lined"),
    )
    return g.select(
        "league", "season", "games", "clubs", "mean_points", "home_win_share",
        F.try_divide(F.col("_lined").cast("double"), F.col("games").cast("double")).alias("with_line_share"),
    )


def travel_totals(ctx: DataFrame) -> DataFrame:
    """Per club and season: kilometres between venues, unknown legs, road games and moves."""
    return ctx.groupBy("team", "season").agg(
        F.sum("distance_from_last_game").alias("km"),
        F.count_if((F.col("game_number") > 1) & F.col("distance_from_last_game").isNull()).alias("unknown_legs"),
        F.count_if(F.col("game_city") != F.col("team_city")).alias("road_games"),
        F.count_if("back_to_back_road").alias("back_to_back_road"),
        F.count_if("moved_overnight").alias("moved_overnight"),
    )


def rest_profile(ctx: DataFrame) -> DataFrame:
    """Rows per season and rest-day value (first games as null), with their share of the season."""
    g = ctx.groupBy("season", "rest_days").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("season"))
    return g.select("season", "rest_days", "rows", (F.col("rows") / total).alias("share"))


def distinct_keys(ctx: DataFrame) -> DataFrame:
    """Distinct games, clubs and venues, and club rows, per season."""
    return ctx.groupBy("season").agg(
        F.count_distinct("game_id").alias("games"),
        F.count_distinct("team").alias("clubs"),
        F.count_distinct("game_city").alias("venues"),
        F.count(F.lit(1)).alias("team_rows"),
    )


def missing_distance_pairs(ctx: DataFrame, dist: DataFrame) -> DataFrame:
    """City pairs the travel features need but the distance table lacks, with their use count."""
    def pair(a: str, b: str):
        ok = F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
        return F.when(ok, F.struct(F.least(a, b).alias("city_a"), F.greatest(a, b).alias("city_b")))

    needs = ctx.select(F.explode(F.array_distinct(F.array_compact(F.array(
        pair("game_city", "team_city"), pair("game_city", "last_city")
    )))).alias("p")).select("p.city_a", "p.city_b")
    counted = needs.groupBy("city_a", "city_b").agg(F.count(F.lit(1)).alias("uses"))
    return counted.join(dist.select("city_a", "city_b"), ["city_a", "city_b"], "left_anti")


def unmatched_odds(odds: DataFrame, team_games: DataFrame) -> DataFrame:
    """Betting rows matching no club game, and club games without a betting row."""
    games = team_games.select("game_id").distinct()
    # A null game_id matches nothing, so the anti-join keeps it.
    odds_only = odds.join(games, "game_id", "left_anti").select(
        F.lit("odds_only").alias("kind"), "row_no", "game_id"
    )
    lined = odds.filter(F.col("game_id").isNotNull()).select("game_id").distinct()
    game_only = games.join(lined, "game_id", "left_anti").select(
        F.lit("game_only").alias("kind"), F.lit(None).cast("long").alias("row_no"), "game_id"
    )
    return odds_only.unionByName(game_only)
