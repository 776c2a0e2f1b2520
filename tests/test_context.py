"""Schedule, travel and form features on a four-game schedule with known answers.

Clubs A, B and C and their cities are made up for the test. A plays at home, at B the next
night, at C the night after, and at home again three days later.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchform.config import STATS, TEAM_GAME_COLUMNS
from matchform.functions import labels
from matchform.operators import context

SCHEMA = ("season int, game_date date, game_id string, team string, opponent string, is_home boolean, "
          "win boolean, " + ", ".join(f"{s} bigint" for s in STATS) + ", "
          + ", ".join(f"opp_{s} bigint" for s in STATS))

GAMES = [  # date, home, away, home points, away points
    (dt.date(2024, 11, 1), "A", "B", 100, 90),
    (dt.date(2024, 11, 2), "B", "A", 95, 105),
    (dt.date(2024, 11, 3), "C", "A", 110, 80),
    (dt.date(2024, 11, 6), "A", "C", 120, 100),
]


def club_games(spark, games=GAMES):
    rows = []
    for d, home, away, hp, ap in games:
        gid = f"{d.month}/{d.day}/{d.year}_{home}_{away}"
        for team, opp, own, other, is_home in ((home, away, hp, ap, True), (away, home, ap, hp, False)):
            stats = {s: 10 for s in STATS} | {"pts": own, "trb": 40, "orb": 10}
            opp_stats = {s: 10 for s in STATS} | {"pts": other, "trb": 40, "orb": 10}
            rows.append((2024, d, gid, team, opp, is_home, own > other, *[stats[s] for s in STATS],
                         *[opp_stats[s] for s in STATS]))
    return spark.createDataFrame(rows, SCHEMA)


def dims(spark):
    teams = spark.createDataFrame([("A", "L", "Acity", 2000), ("B", "L", "Bcity", None), ("C", "L", "Ccity", 1990)],
                                  "team string, league string, city string, first_season int")
    cities = spark.createDataFrame([("Acity", 3, 10), ("Bcity", 2, None), ("Ccity", 0, 1600)],
                                   "city string, zone int, elevation_m int")
    dist = spark.createDataFrame([("Acity", "Bcity", 100.0), ("Bcity", "Ccity", 200.0), ("Ccity", "Ccity", 0.0)],
                                 "city_a string, city_b string, distance_km double")
    odds = spark.createDataFrame([("11/6/2024_A_C", 7, 2), ("11/6/2024_A_C", 9, 1)],
                                 "game_id string, game_hour int, row_no bigint")
    return teams, cities, dist, odds


def test_four_game_schedule(spark):
    ctx = context.team_context(club_games(spark), *dims(spark))
    assert ctx.count() == 8
    cols = ["game_number", "rest_days", "opp_rest_days", "game_city", "last_city", "game_zone", "time_zone_diff",
            "time_zone_change", "distance_from_home", "distance_from_last_game", "played_yesterday",
            "moved_overnight", "back_to_back_road", "played_road_last_night", "high_elevation", "game_hour"]
    got = [tuple(r) for r in ctx.filter("team = 'A'").orderBy("game_date").select(*cols).collect()]
    assert got == [
        (1, None, None, "Acity", None, 3, 0, None, 0.0, None, False, False, False, False, False, None),
        (2, 1, 1, "Bcity", "Acity", 2, -1, -1, 100.0, 100.0, True, True, False, False, None, None),
        (3, 1, None, "Ccity", "Bcity", 0, -3, -2, None, 200.0, True, True, True, True, True, None),
        (4, 3, 3, "Acity", "Ccity", 3, 0, 3, 0.0, None, False, False, False, False, False, 9),
    ]
    assert ctx.filter("team = 'A'").select(F.sum("margin")).first()[0] == 10 + 10 - 30 + 20
    assert set(ctx.columns) >= set(TEAM_GAME_COLUMNS)


@pytest.mark.parametrize("include_current", [False, True])
def test_changing_a_game_never_changes_its_own_earlier_form(spark, include_current):
    """With earlier-games form, a game's box score cannot reach its own features."""
    changed = [*GAMES[:3], (GAMES[3][0], "A", "C", 60, 140)]
    teams, cities, dist, odds = dims(spark)

    def form(games):
        f = context.team_form(club_games(spark, games), teams, cities, dist, odds, include_current=include_current)
        return {r.game_number: (r.avg_pts, r.efg_pct, r.avg_win) for r in f.filter("team = 'A'").collect()}

    before, after = form(GAMES), form(changed)
    assert [before[n] for n in (1, 2, 3)] == [after[n] for n in (1, 2, 3)]
    assert (before[4] == after[4]) is (not include_current)
    if not include_current:
        assert before[1] == (None, None, None)
        assert before[4][0] == pytest.approx((100 + 105 + 80) / 3)


def test_labels_pushes_and_favourites(spark):
    rows = [(-7, -6.5), (-6, -6.0), (3, -2.0), (-5, 0.0), (8, 4.5), (2, 4.5), (1, None)]
    df = spark.createDataFrame(rows, "m bigint, s double")
    m, s = F.col("m"), F.col("s")
    got = [tuple(r) for r in df.select(
        labels.residual(m, s), labels.home_cover(m, s), labels.home_cover(m, s, push_covers=True),
        labels.favorite_cover(m, s),
    ).collect()]
    assert got == [
        (-0.5, True, True, 1), (0.0, False, True, 0), (5.0, False, False, 0), (-5.0, True, True, 0),
        (3.5, False, False, 1), (-2.5, True, True, 0), (None, None, None, None),
    ]
