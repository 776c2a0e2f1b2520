"""Crawled box-score lines joined to their scoreboard games, and crawl coverage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import PLAYER_GAME_COLUMNS, STATS
from ..functions import text
from .partitions import by_key


def crawled_player_games(lines: DataFrame, games: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Box-score lines typed as player-game rows, taking game attributes from the scoreboard.

    The side read from the page decides club, opponent and scores, so the id is right from the
    start and needs no repair. Other columns of either side to ``keep`` come first.
    """
    fields = ["game_id", "season", "game_date", "home_team", "away_team", "home_score", "away_score", "box_url"]
    g = games.select(*fields, *[c for c in keep or [] if c in games.columns])
    joined = lines.join(g, lines["page_url"] == g["box_url"], "inner")
    home = F.col("side") == "home"
    team_score = F.when(home, F.col("home_score")).otherwise(F.col("away_score"))
    opp_score = F.when(home, F.col("away_score")).otherwise(F.col("home_score"))
    cols = {
        "season": F.col("season"),
        "game_date": F.col("game_date"),
        "game_id": F.col("game_id"),
        "team": F.when(home, F.col("home_team")).otherwise(F.col("away_team")),
        "opponent": F.when(home, F.col("away_team")).otherwise(F.col("home_team")),
        "name": F.col("name"),
        "started": F.col("started"),
        "is_home": home,
        "win": team_score > opp_score,
        "team_score": team_score,
        "opp_score": opp_score,
        "seconds_played": F.when(F.col("played"), text.seconds_played(F.col("minutes"))).otherwise(F.lit(0)),
        "plus_minus": F.col("plus_minus"),
        **{s: F.col(s) for s in STATS},
    }
    return joined.select(*(keep or []), *[cols[c].alias(c) for c in PLAYER_GAME_COLUMNS])


def combine_player_games(archived: DataFrame, crawled: DataFrame, partitions: int | None = None, highest: list[str] | None = None) -> DataFrame:
    """Archived and crawled rows together; a (game_id, team, name) in both keeps the crawled rows.

    Two players of one name in the same source both stay. In columns ``highest``, every row takes the highest value of its
    club in the game, that of dropped rows included.

    The union is hash-partitioned by ``game_id`` once, into ``partitions`` parts (default: the session's). The de-duplication here and the club
    aggregation that usually follows both group within a game, so they reuse that partitioning.
    """
    both = by_key(archived.withColumn("_src", F.lit(0)).unionByName(crawled.withColumn("_src", F.lit(1))), ["game_id"], partitions)
    from pyspark.sql import Window

    if highest:
        club = Window.partitionBy("game_id", "team")
        both = both.withColumns({c: F.max(c).over(club) for c in highest})
    w = Window.partitionBy("game_id", "team", "name")
    return both.withColumn("_best", F.max("_src").over(w)).filter("_src = _best").drop("_best", "_src")


def crawl_coverage(games: DataFrame, pages: DataFrame) -> DataFrame:
    """Scoreboard games without a usable box-score page, and box-score pages nothing links.

    A page is usable when some fetch of it succeeded with a body holding both player tables.
    """
    from ..sources.pages import TABLE, spread_for_parsing

    usable = (
        spread_for_parsing(pages.select("page_url", "http_status", "html")).filter((F.col("http_status") == 200) & F.col("html").isNotNull())
        .filter(F.size(F.regexp_extract_all("html", F.lit(TABLE), 1)) >= 3)
        .select(F.col("page_url").alias("box_url"))
        .distinct()
    )
    missing = games.select("game_id", "box_url").join(usable, "box_url", "left_anti").select(
        F.lit("missing_box").alias("kind"), "game_id", F.col("box_url").alias("page_url"),
    )
    linked = games.select(F.col("box_url").alias("page_url")).filter(F.col("page_url").isNotNull())
    orphans = (
        pages.select("page_url").distinct()
        .join(linked, "page_url", "left_anti")
        .select(F.lit("orphan_box").alias("kind"), F.lit(None).cast("string").alias("game_id"), "page_url")
    )
    return missing.unionByName(orphans)
