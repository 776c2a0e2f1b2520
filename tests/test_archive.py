"""Cleaning of the archived player-line export on small made-up lines with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchform.config import STATS
from matchform.operators import archive, crawl, teams
from matchform.operators.partitions import parts_for

SCHEMA = ("seq bigint, game_id string, game_date string, team string, opponent string, name string, "
          "started boolean, outcome string, team_score string, opp_score string, minutes string, "
          "plus_minus string, " + ", ".join(f"{s} string" for s in STATS) + ", loaded_at timestamp")
LOADED = dt.datetime(2024, 11, 2)


def line(seq, gid, team, opp, name, minutes="10:30", pm="+3", pts="4", outcome="winner", started=True,
         stats=None, loaded=LOADED):
    values = stats or {s: "1" for s in STATS}
    values = {**values, "pts": pts}
    score, other = ("100", "90") if outcome == "winner" else ("90", "100")
    return (seq, gid, "11/1/2024", team, opp, name, started, outcome, score, other, minutes, pm,
            *[values[s] for s in STATS], loaded)


def test_archive_player_games_canonical_ids_repeats_and_casts(spark):
    gid, mirrored = "11/1/2024_Home Club_Away Club", "11/1/2024_Away Club_Home Club"
    rows = [
        line(1, gid, "Away Club", "Home Club", "Ann Able", outcome="loser"),
        line(2, gid, "Away Club", "Home Club", "Team", minutes="", pm="", outcome="loser"),
        line(3, mirrored, "Home Club", "Away Club", " BOB BAKER "),
        line(4, mirrored, "Home Club", "Away Club", "Reserves", minutes="MP", pts="PTS"),
        line(5, mirrored, "Home Club", "Away Club", "Cy Cole", minutes="DNP", pm="", pts="",
             stats={s: "" for s in STATS}, started=False),
        line(6, mirrored, "Home Club", "Away Club", "Dee Dunn", minutes="61:05", pm="-2", pts="n/a"),
        # A reload of Bob Baker's line with corrected points, loaded later under a new seq.
        line(9, mirrored, "Home Club", "Away Club", "bob baker", pts="12"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.team, r.name): r for r in archive.archive_player_games(df).collect()}
    assert set(got) == {("Away Club", "Ann Able"), ("Away Club", "Team"), ("Home Club", "bob baker"),
                        ("Home Club", "Cy Cole"), ("Home Club", "Dee Dunn")}
    assert {r.game_id for r in got.values()} == {gid}
    assert {r.season for r in got.values()} == {2024}
    assert [got[("Home Club", n)].is_home for n in ("bob baker", "Cy Cole")] == [True, True]
    assert got[("Away Club", "Ann Able")].is_home is False
    assert got[("Away Club", "Ann Able")].win is False and got[("Home Club", "Dee Dunn")].win is True
    assert got[("Home Club", "bob baker")].pts == 12
    assert (got[("Away Club", "Ann Able")].seconds_played, got[("Away Club", "Ann Able")].plus_minus) == (630, 3)
    assert (got[("Home Club", "Cy Cole")].seconds_played, got[("Home Club", "Cy Cole")].pts) == (0, None)
    dee = got[("Home Club", "Dee Dunn")]
    assert (dee.seconds_played, dee.plus_minus, dee.pts, dee.fg) == (3665, -2, None, 1)
    assert got[("Away Club", "Team")].seconds_played == 0

    ids = {r.raw_id: tuple(r) for r in archive.canonical_game_ids(df).collect()}
    assert ids == {gid: (gid, gid, "Home Club", False), mirrored: (mirrored, gid, "Home Club", True)}

    dupes = [tuple(r) for r in archive.duplicate_line_report(df).collect()]
    assert dupes == [(gid, "Home Club", "bob baker", 2, 3, 9, False)]

    rejects = sorted((r.seq, r.column, r.value) for r in archive.strict_cast_rejects(df).collect())
    assert rejects == [(6, "pts", "n/a")]


def test_team_games_sums_and_opponent_totals(spark):
    gid = "11/1/2024_Home Club_Away Club"
    rows = [
        line(1, gid, "Away Club", "Home Club", "A1", pts="10", outcome="loser"),
        line(2, gid, "Away Club", "Home Club", "A2", pts="", outcome="loser"),
        line(3, gid, "Home Club", "Away Club", "H1", pts="7"),
        line(4, gid, "Home Club", "Away Club", "H2", pts="8"),
    ]
    players = archive.archive_player_games(spark.createDataFrame(rows, SCHEMA))
    got = {r.team: r for r in teams.team_games(players).collect()}
    assert (got["Away Club"].pts, got["Away Club"].opp_pts, got["Away Club"].fg) == (10, 15, 2)
    assert (got["Home Club"].pts, got["Home Club"].opp_pts) == (15, 10)
    assert got["Home Club"].is_home and not got["Away Club"].is_home
    assert got["Home Club"].win and not got["Away Club"].win
    totals = [tuple(r) for r in teams.game_totals(teams.team_games(players)).collect()]
    assert len(totals) == 1 and totals[0][:3] == (gid, "Home Club", "Away Club")
    assert totals[0][-2:] == (25, 5)


def test_clubs_summed_in_place_equal_those_of_combined_players(spark):
    both, alone = "11/1/2024_Home Club_Away Club", "11/2/2024_Home Club_Away Club"
    rows = [
        line(1, both, "Home Club", "Away Club", "Ann", pts="7"), line(2, both, "Home Club", "Away Club", "Bea", pts="8"),
        line(3, both, "Away Club", "Home Club", "Cy", pts="3"),
        line(4, alone, "Home Club", "Away Club", "Ann", pts="1"), line(5, alone, "Home Club", "Away Club", "Bea", pts="2"),
    ]
    rows = [r if r[1] == both else (*r[:2], "11/2/2024", *r[3:]) for r in rows]
    undated = [list(line(i, both, "Home Club", "Away Club", name, pts="20")) for i, name in ((6, "Ann"), (7, "Dee"))]
    for r in undated:
        r[2] = None
    df = spark.createDataFrame([*rows, *map(tuple, undated)], SCHEMA)
    players = archive.archive_player_games(df)
    crawled = players.filter(F.col("game_id") == both).filter("name = 'Ann'").limit(1).withColumn("pts", F.lit(50))
    expected = teams.team_games(crawl.combine_player_games(players, crawled))

    lines = archive.archive_player_games(df, True, 5, teams.SUMMED_COLUMNS)
    summed = teams.summed_in_place(lines, archive.GAME_KEY, archive.games_among(df, crawled))
    got = teams.team_games(crawl.combine_player_games(summed, crawled.select(summed.columns)))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert {(r.game_id, r.team): r.pts for r in got.collect()} == {(both, "Home Club"): 78, (both, "Away Club"): 3, (alone, "Home Club"): 3}
    # Both players of the game that no other source has arrive as one row.
    assert summed.filter(F.col("game_id") == alone).count() == 1


def test_scores_are_checked_along_with_club_sums(spark):
    both, alone = "11/1/2024_Home Club_Away Club", "11/2/2024_Home Club_Away Club"
    rows = [line(1, both, "Home Club", "Away Club", "Ann", pts="7"), line(2, both, "Home Club", "Away Club", "Bea", pts="n/a"), line(3, alone, "Home Club", "Away Club", "Ann", pts="")]
    rows[2] = (*rows[2][:2], "11/2/2024", *rows[2][3:])
    df = spark.createDataFrame(rows, SCHEMA)
    players = archive.archive_player_games(df)
    score = players.filter("name = 'Ann' and pts = 7").first().team_score
    # The crawled row replaces Ann's archived one, whose recorded score is higher and still counts.
    crawled = players.filter("name = 'Ann' and pts = 7").withColumns({"pts": F.lit(50), "team_score": F.lit(score - 1)})

    lines = teams.with_checks(archive.archive_player_games(df, True, 5, [*teams.SUMMED_COLUMNS, "team_score", "seconds_played"]))
    summed = teams.summed_in_place(lines, archive.GAME_KEY, archive.games_among(df, crawled), checks=True)
    combined = crawl.combine_player_games(summed, teams.with_checks(crawled).select(summed.columns), highest=["recorded_score"])
    got = {r.game_id: (r.pts, r.recorded_score, r.lines_without_points) for r in teams.team_games(combined, checks=True).collect()}
    assert got == {both: (50, score, 1), alone: (None, score, 1)}


def test_player_lines_are_shuffled_once_by_game(spark):
    df = spark.createDataFrame([line(1, "11/1/2024_A_B", "A", "B", "Ann")], SCHEMA)
    plan = archive.archive_player_games(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange hashpartitioning(gk_day") == 1


def test_player_rows_are_shuffled_into_parts_that_follow_their_number(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [parts_for(spark, n) for n in (0, 9_000, 100 * cores * 1_000)] == [1, 1, cores]
    assert [parts_for(spark, n) for n in (40_000_000, 150_000_000, 600_000_000)] == [160, 200, 600]
    gid = "11/1/2024_Home Club_Away Club"
    df = spark.createDataFrame([line(i, gid, "Home Club", "Away Club", f"Player {i}") for i in range(3)], SCHEMA)
    archived = archive.archive_player_games(df, partitions=13)
    assert archived.rdd.getNumPartitions() == 13 and archived.count() == 3
    assert crawl.combine_player_games(archived, archived.limit(0), 7).rdd.getNumPartitions() == 7


def test_archived_seasons_are_those_of_players(spark):
    gid = "11/1/2024_Home Club_Away Club"
    players, header = line(1, gid, "Home Club", "Away Club", "Ann Able"), list(line(2, gid, "Home Club", "Away Club", "Reserves"))
    header[2] = "11/1/2019"
    undated = list(line(3, gid, "Home Club", "Away Club", "Cy Cole"))
    undated[2] = "2/30/2024"
    df = spark.createDataFrame([players, tuple(header), tuple(undated)], SCHEMA)
    assert {r.season for r in archive.archived_seasons(df).collect()} == {2024, None}
