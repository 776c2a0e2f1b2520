"""Small hand-built cases: rows that must not be lost, and values on the edge."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchform.functions.text import to_double
from matchform.operators.crawl import combine_player_games
from matchform.sources.odds import ODDS_COLUMNS, odds_games


def test_number_text_is_strict(spark):
    texts = ["1.5", " -3 ", ".5", "2e1", "1.5d", "NaN", "Infinity", "PK", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", to_double(F.col("t")).alias("x"))
    assert [r.x for r in rows.orderBy("i").collect()] == [1.5, -3.0, 0.5, 20.0] + [None] * 6


def test_players_of_one_name_both_stay(spark):
    schema = "game_id string, team string, name string, pts int"
    archived = spark.createDataFrame([("g", "t", "A", 1), ("g", "t", "B", 2), ("g", "t", "B", 3)], schema)
    crawled = spark.createDataFrame([("g", "t", "A", 4), ("g", "t", "A", 5)], schema)
    assert sorted(r.pts for r in combine_player_games(archived, crawled).collect()) == [2, 3, 4, 5]


def test_bad_numbers_in_the_betting_export_become_null(spark):
    columns = ["row_no", "date", "home_team", "visitor_team", *ODDS_COLUMNS]
    values = {"home_closing_line": "1.5d", "closing_total": "NaN", "home_opener": "-3.5", "home_score": "101"}
    lines = spark.createDataFrame([(1, "1/2/20 7:00", "A", "B", *[values.get(c) for c in ODDS_COLUMNS])], ", ".join(f"{c} {'long' if c == 'row_no' else 'string'}" for c in columns))
    aliases = spark.createDataFrame([], "full_name string, team string")
    row = odds_games(lines, aliases, spark.createDataFrame([("A",), ("B",)], "team string")).first()
    assert (row.spread, row.total_close, row.spread_open, row.home_score, row.game_id) == (None, None, -3.5, 101, "1/2/2020_A_B")
