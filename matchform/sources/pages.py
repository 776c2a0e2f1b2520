"""Extraction of stored scoreboard and box-score pages.

The pages are machine-generated and regular, so extraction uses Spark's regular-expression
functions and higher-order array functions: parsing stays in the JVM, in parallel over pages,
with no Python worker in the loop. Unreadable pieces become null and are filtered or reported
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BOX_CELL_POSITIONS, STATS
from ..functions import text
from ..operators.latest import first_per_key, latest_per_key

GAME_BLOCK_OPEN = '<div class="game_summary expanded nohover">'
TABLE = r"(?s)<table[^>]*>(.*?)</table>"
ROW = r"(?s)<tr[^>]*>(.*?)</tr>"
CELL = r"(?s)<td[^>]*>(.*?)</td>"
HEAD_CELL = r"(?s)<th[^>]*>(.*?)</th>"
LINK_TEXT = r"(?s)<a[^>]*>(.*?)</a>"
HREF = r"""<a[^>]*href="([^"]*)\""""
PARAGRAPH = r"(?s)<p[^>]*>(.*?)</p>"
BODY = r"(?s)<tbody[^>]*>(.*?)</tbody>"

# Body rows that are column headings or totals, not players.
BOX_MARKER_ROWS = ["Reserves", "Team Totals"]


def strip_tags(c: Column) -> Column:
    """Inner text of an HTML fragment, trimmed. Most fragments hold no tag, so the costly search for tags is left out for them."""
    return F.trim(F.when(c.contains("<"), F.regexp_replace(c, "<[^>]*>", "")).otherwise(c))


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Spreads a batch of pages over all cores when its scan yields fewer partitions than cores.

    Parsing costs CPU per page, and a landed file with few row groups would otherwise be parsed
    by a few tasks. Large inputs already arrive in many partitions and are left as they are, so
    no shuffle is added where the data is big.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() >= cores:
        return pages
    return pages.repartition(cores)


def latest_fetch(pages: DataFrame, key: str = "page_url", order: str = "fetched_at") -> DataFrame:
    """Keeps the latest fetch of each page (see :mod:`matchform.operators.latest`)."""
    return latest_per_key(pages, [key], order)


def fetch_games(pages: DataFrame, site: str = "https://boxscores.example.net") -> DataFrame:
    """Each scoreboard fetch with the array of games its page lists, read per row.

    The crawl day is the game date; impossible days (such as 4/31) parse to null and give an
    empty array. A block whose names or scores cannot be read is left out.
    """
    d = text.parse_mdy(F.col("crawl_day"))
    blocks = F.filter(F.split("html", GAME_BLOCK_OPEN), lambda _, i: i > 0)

    def game(block: Column, i: Column) -> Column:
        rows = F.regexp_extract_all(F.regexp_extract(block, TABLE, 1), F.lit(ROW), 1)
        href = F.regexp_extract(F.regexp_extract(block, PARAGRAPH, 1), HREF, 1)

        def side(k: int) -> tuple[Column, Column]:
            row = F.get(rows, k)
            name = F.nullif(strip_tags(F.regexp_extract(row, LINK_TEXT, 1)), F.lit(""))
            score = strip_tags(F.get(F.regexp_extract_all(row, F.lit(CELL), 1), 1)).try_cast("int")
            return name, score

        away, away_score = side(0)
        home, home_score = side(1)
        return F.struct(
            i.alias("block_no"),
            text.build_game_id(d, home, away).alias("game_id"),
            text.season_of(d).alias("season"),
            d.alias("game_date"),
            F.col("league").alias("league"),
            home.alias("home_team"), away.alias("away_team"),
            home_score.alias("home_score"), away_score.alias("away_score"),
            (home_score > away_score).alias("home_win"),
            F.when(href.startswith("/"), F.concat(F.lit(site), href)).otherwise(F.nullif(href, F.lit(""))).alias("box_url"),
        )

    games = F.filter(
        F.transform(blocks, game),
        lambda g: g["home_team"].isNotNull() & g["away_team"].isNotNull()
        & g["home_score"].isNotNull() & g["away_score"].isNotNull() & g["game_date"].isNotNull(),
    )
    return pages.select("page_url", "fetched_at", F.when(d.isNotNull(), games).otherwise(F.array()).alias("games"))


GAME_FIELDS = ["game_id", "season", "game_date", "league", "home_team", "away_team", "home_score",
               "away_score", "home_win", "box_url"]


def games_of_latest(fetches: DataFrame) -> DataFrame:
    """Games of the latest fetch of each page, one row per game id."""
    latest = latest_fetch(fetches)
    games = latest.select("page_url", "fetched_at", F.explode("games").alias("g")).select(
        "page_url", "fetched_at", "g.*"
    )
    # Latest fetch first (a missing fetch time last), then the smaller page address and block.
    order = F.struct(
        F.col("fetched_at").isNull(), -F.unix_micros(F.col("fetched_at").cast("timestamp")),
        F.col("page_url"), F.col("block_no"),
    )
    return first_per_key(games, ["game_id"], order).select(*GAME_FIELDS)


def scoreboard_games(pages: DataFrame, site: str = "https://boxscores.example.net") -> DataFrame:
    """Scoreboard pages to one row per game: both clubs, scores, winner flag and box-score link.

    Only the latest fetch of each page counts, and a game listed twice is kept once.
    """
    cols = spread_for_parsing(pages.select("page_url", "league", "crawl_day", "fetched_at", "html"))
    return games_of_latest(fetch_games(cols, site))


def _page_checks(pages: DataFrame) -> DataFrame:
    """Adds the page's tables and its quarantine reason (null for a readable page)."""
    tables = F.regexp_extract_all("html", F.lit(TABLE), 1)
    return pages.withColumn("_tables", tables).withColumn(
        "reason",
        F.when((F.col("http_status") != 200) | F.col("html").isNull(), F.lit("fetch_failed"))
        .when(~F.col("html").contains("</html>"), F.lit("truncated"))
        .when(F.size("_tables") < 3, F.lit("missing_table")),
    )


def _side_rows(table: Column, side: str) -> Column:
    """Body rows of one player table as structs (side, row_pos, name, cells)."""
    rows = F.regexp_extract_all(F.regexp_extract(table, BODY, 1), F.lit(ROW), 1)
    return F.transform(rows, lambda r, i: F.struct(
        F.lit(side).alias("side"),
        i.alias("row_pos"),
        strip_tags(F.regexp_extract(r, HEAD_CELL, 1)).alias("name"),
        F.transform(F.regexp_extract_all(r, F.lit(CELL), 1), lambda c: strip_tags(c)).alias("cells"),
    ))


def box_fetches(pages: DataFrame) -> DataFrame:
    """Each fetch with its quarantine reason and, when readable, its extracted body rows.

    Extraction runs per fetch, before any shuffle, so choosing the latest fetch of each page
    moves the extracted rows instead of whole pages.
    """
    checked = _page_checks(spread_for_parsing(pages.select("page_url", "fetched_at", "http_status", "html")))
    rows = F.concat(_side_rows(F.get("_tables", 0), "away"), _side_rows(F.get("_tables", 2), "home"))
    return checked.select(
        "page_url", "fetched_at", "http_status", "reason",
        F.when(F.col("reason").isNull(), rows).alias("rows"),
    )


def _box_rows(fetches: DataFrame) -> DataFrame:
    """Body rows of the given fetches, header and footer rows dropped."""
    return fetches.select("page_url", F.inline("rows")).filter(~F.col("name").isin(*BOX_MARKER_ROWS))


def readable_box_pages(pages: DataFrame) -> DataFrame:
    """The latest successful fetch of each box-score page, with its reason and extracted rows."""
    ok = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    return latest_fetch(box_fetches(ok))


def boxscore_lines(pages: DataFrame) -> DataFrame:
    """Box-score pages to one row per player line with side, position and sixteen values.

    A row with one cell is a did-not-play row (no minutes or statistics). Rows with 2 to 19
    cells and pages that are cut off or lack a player table give no rows; they are listed by
    :func:`page_quarantine`.
    """
    rows = _box_rows(readable_box_pages(pages).filter(F.col("reason").isNull()))
    n = F.size("cells")
    played = n >= 20

    def cell(i: int) -> Column:
        return F.when(played, F.get(F.col("cells"), i))

    values = {s: cell(BOX_CELL_POSITIONS[s]).try_cast("int").alias(s) for s in STATS}
    return rows.filter((n <= 1) | played).select(
        "page_url", "side", "row_pos", "name",
        played.alias("played"),
        ((F.col("row_pos") < 5) & played).alias("started"),
        cell(BOX_CELL_POSITIONS["minutes"]).alias("minutes"),
        *values.values(),
        cell(BOX_CELL_POSITIONS["plus_minus"]).try_cast("int").alias("plus_minus"),
    )


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Box-score pages and player rows that cannot be read, with the reason.

    Checks the latest fetch of each page: ``fetch_failed`` (no successful body), ``truncated``
    (no closing html tag), ``missing_table`` (table 0 or 2 absent), and per row ``bad_row``
    (2 to 19 cells). A page with a page-level reason has no row-level entries.
    """
    checked = latest_fetch(box_fetches(pages))
    page_level = checked.filter(F.col("reason").isNotNull()).select(
        "page_url", "reason", F.lit(None).cast("int").alias("row_pos"),
    )
    rows = _box_rows(checked.filter(F.col("reason").isNull()))
    n = F.size("cells")
    bad = rows.filter((n >= 2) & (n <= 19)).select("page_url", F.lit("bad_row").alias("reason"), "row_pos")
    return page_level.unionByName(bad)
