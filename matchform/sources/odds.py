"""The betting-line export: typed values, game date and hour, and club names resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text

# Export column -> (our column, type).
ODDS_COLUMNS = {
    "home_score": ("home_score", "int"),
    "visitor_score": ("away_score", "int"),
    "home_opener": ("spread_open", "double"),
    "home_closing_line": ("spread", "double"),
    "home_juice": ("home_juice", "int"),
    "visitor_juice": ("away_juice", "int"),
    "opening_total": ("total_open", "double"),
    "closing_total": ("total_close", "double"),
    "over_juice": ("over_juice", "int"),
    "under_juice": ("under_juice", "int"),
    "home_ml_open": ("home_ml_open", "int"),
    "home_ml": ("home_ml", "int"),
    "visitor_ml_open": ("away_ml_open", "int"),
    "visitor_ml": ("away_ml", "int"),
}


def name_lookup(aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Lower-cased spelling -> (club, via): aliases first, then the clubs' own names."""
    by_alias = aliases.select(F.lower(F.trim("full_name")).alias("spelling"), "team", F.lit("alias").alias("via"))
    by_club = teams.select(F.lower(F.trim("team")).alias("spelling"), "team", F.lit("club").alias("via"))
    both = by_alias.unionByName(by_club.join(by_alias.select("spelling"), "spelling", "left_anti"))
    # An alias spelled like two clubs would be ambiguous; keep one club per spelling.
    return both.groupBy("spelling").agg(F.min_by(F.struct("team", "via"), "via").alias("m")).select(
        "spelling", "m.team", "m.via"
    )


def parse_odds_date(c):
    """``M/D/YY H:MM`` (or a four-digit year) to (date, hour); two-digit years read as 20YY."""
    day = F.split_part(F.trim(c), F.lit(" "), F.lit(1))
    parts = F.split(day, "/")
    year = F.get(parts, 2)
    year4 = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    d = F.try_to_date(F.concat_ws("/", F.get(parts, 0), F.get(parts, 1), year4), "M/d/yyyy")
    clock = F.split_part(F.trim(c), F.lit(" "), F.lit(2))
    hour = F.split_part(clock, F.lit(":"), F.lit(1)).try_cast("int")
    return d, hour


def odds_games(lines: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """One typed row per export row, with the game id built from the resolved club names.

    Names are matched without edge spaces or case; an unmatched name leaves the club and the
    game id null. ``PK`` (pick'em) and empty lines are null.
    """
    lookup = name_lookup(aliases, teams)
    home_l = lookup.select(F.col("spelling").alias("_hs"), F.col("team").alias("home_team"))
    away_l = lookup.select(F.col("spelling").alias("_as"), F.col("team").alias("away_team"))
    d, hour = parse_odds_date(F.col("date"))
    typed = lines.select(
        "row_no",
        d.alias("game_date"),
        hour.alias("game_hour"),
        F.lower(F.trim("home_team")).alias("_hs"),
        F.lower(F.trim("visitor_team")).alias("_as"),
        *[(text.to_int if t == "int" else text.to_double)(F.col(src)).alias(dst) for src, (dst, t) in ODDS_COLUMNS.items()],
    )
    resolved = typed.join(home_l, "_hs", "left").join(away_l, "_as", "left")
    return resolved.select(
        "row_no",
        text.build_game_id(F.col("game_date"), F.col("home_team"), F.col("away_team")).alias("game_id"),
        "game_date", "game_hour", "home_team", "away_team",
        *[dst for dst, _ in ODDS_COLUMNS.values()],
    )


def odds_name_resolution(lines: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Every distinct spelling in the export with the club it resolves to and how."""
    names = lines.select(F.explode(F.array("home_team", "visitor_team")).alias("raw_name"))
    counts = names.groupBy("raw_name").agg(F.count(F.lit(1)).alias("rows"))
    lookup = name_lookup(aliases, teams)
    return (
        counts.withColumn("spelling", F.lower(F.trim("raw_name")))
        .join(lookup, "spelling", "left")
        .select("raw_name", "team", F.coalesce("via", F.lit("none")).alias("via"), "rows")
    )
