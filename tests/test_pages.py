"""Extraction of rendered scoreboard and box-score pages: known rows in, the same rows out.

All clubs, players and pages here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from matchform.sources import pages

SITE = "https://boxscores.example.net"


def scoreboard_html(games):
    """A scoreboard page listing ``games`` as (away, away_pts, home, home_pts, box_path)."""
    blocks = []
    for away, ap, home, hp, path in games:
        aw, hw = ("winner", "loser") if str(ap) > str(hp) else ("loser", "winner")
        blocks.append(
            '<div class="game_summary expanded nohover"><table class="teams"><tbody>'
            f'<tr class="{aw}"><td><a href="/teams/x/">{away}</a></td><td class="right">{ap}</td>'
            f'<td class="right gamelink"><a href="{path}">Final</a></td></tr>'
            f'<tr class="{hw}"><td><a href="/teams/y/">{home}</a></td><td class="right">{hp}</td>'
            '<td class="right">&nbsp;</td></tr></tbody></table>'
            f'<table><tbody><tr><td>{away}</td><td>30</td></tr><tr><td>{home}</td><td>31</td></tr></tbody></table>'
            f'<p class="links"><a href="{path}">Box Score</a> <a href="/plays/z.html">Play-By-Play</a></p></div>'
        )
    return '<!DOCTYPE html><html><body><div class="game_summaries">' + "".join(blocks) + "</div></body></html>"


def player_row(name, cells):
    tds = "".join(f'<td class="right" data-stat="c{i}">{c}</td>' for i, c in enumerate(cells))
    return f'<tr><th scope="row" class="left"><a href="/players/p.html">{name}</a></th>{tds}</tr>'


RESERVES = "<tr class=\"thead\"><th>Reserves</th>" + "".join(f"<td>h{i}</td>" for i in range(20)) + "</tr>"


def full_cells(seed):
    """Twenty cells with the sixteen read values derived from ``seed``."""
    v = [f"{seed}:0{seed % 10}"] + [str(seed + i) for i in range(1, 19)] + [f"+{seed % 7}"]
    v[3], v[6], v[9] = ".500", ".400", ".750"
    return v


def box_table(rows):
    body = "".join(rows)
    return (f'<table class="sortable stats_table"><thead><tr><th>Starters</th></tr></thead><tbody>{body}</tbody>'
            '<tfoot><tr><th>Team Totals</th><td>1</td></tr></tfoot></table>')


def box_html(away_rows, home_rows, cut=False):
    html = ("<!DOCTYPE html><html><body><div>" + box_table(away_rows) + "</div><div><table id=\"four-factors\">"
            "<tbody><tr><th>x</th><td>1</td></tr></tbody></table></div><div>" + box_table(home_rows)
            + "</div></body></html>")
    return html[: len(html) // 2] if cut else html


def test_scoreboard_games_latest_fetch_and_impossible_days(spark):
    t0, t1 = dt.datetime(2025, 3, 16, 1), dt.datetime(2025, 3, 16, 9)
    first = scoreboard_html([("Away One", 101, "Home One", 99, "/boxscores/a.html"),
                             ("Away Two", 90, "Home Two", 95, "/boxscores/b.html")])
    refetch = scoreboard_html([("Away One", 101, "Home One", 99, "/boxscores/a.html")])
    unreadable = scoreboard_html([("Away Three", "x", "Home Three", 80, "/boxscores/c.html"),
                                  ("  Away Four ", 77, "Home Four", 88, "/boxscores/d.html")])
    impossible = scoreboard_html([("Away Five", 70, "Home Five", 71, "/boxscores/e.html")])
    rows = [
        ("u1", "L1", "3/15/2025", t0, first),
        ("u1", "L1", "3/15/2025", t1, refetch),
        ("u2", "L1", "3/16/2025", t0, unreadable),
        ("u3", "L1", "4/31/2025", t0, impossible),
    ]
    df = spark.createDataFrame(rows, "page_url string, league string, crawl_day string, fetched_at timestamp, html string")
    got = sorted(tuple(r) for r in pages.scoreboard_games(df).collect())
    assert got == sorted([
        ("3/15/2025_Home One_Away One", 2024, dt.date(2025, 3, 15), "L1", "Home One", "Away One", 99, 101, False,
         SITE + "/boxscores/a.html"),
        ("3/16/2025_Home Four_Away Four", 2024, dt.date(2025, 3, 16), "L1", "Home Four", "Away Four", 88, 77, True,
         SITE + "/boxscores/d.html"),
    ])


def test_boxscore_lines_positions_did_not_play_and_quarantine(spark):
    away = [player_row(f"  Starter {i} ", full_cells(10 + i)) for i in range(5)]
    away += [RESERVES, player_row("Bench One", full_cells(20)),
             '<tr><th scope="row" class="left">Sitting Out</th><td class="center" colspan="20">Did Not Play</td></tr>',
             player_row("Short Row", full_cells(30)[:19])]
    home = [player_row("Home Player", full_cells(40))]
    t0, t1 = dt.datetime(2025, 3, 16, 1), dt.datetime(2025, 3, 16, 2)
    good = box_html(away, home)
    rows = [
        ("p1", t0, 503, None),
        ("p1", t1, 200, good),
        ("p2", t0, 200, box_html(home, home, cut=True)),
        ("p3", t0, 200, "<html><body>" + box_table(home) + "</body></html>"),
        ("p4", t0, 503, None),
    ]
    df = spark.createDataFrame(rows, "page_url string, fetched_at timestamp, http_status int, html string")
    got = {(r.side, r.row_pos): r for r in pages.boxscore_lines(df).collect()}
    assert {r.page_url for r in got.values()} == {"p1"}
    # Rows 0-4 starters, 5 the Reserves header (dropped), 6 a reserve, 7 did not play, 8 the short row.
    assert sorted(got) == [("away", 0), ("away", 1), ("away", 2), ("away", 3), ("away", 4), ("away", 6),
                           ("away", 7), ("home", 0)]
    s0 = got[("away", 0)]
    assert (s0.name, s0.played, s0.started, s0.minutes) == ("Starter 0", True, True, "10:00")
    assert (s0.fg, s0.fga, s0.fg3, s0.fg3a, s0.ft, s0.fta, s0.orb) == (11, 12, 14, 15, 17, 18, 20)
    assert (s0.trb, s0.ast, s0.stl, s0.blk, s0.tov, s0.pf, s0.pts, s0.plus_minus) == (22, 23, 24, 25, 26, 27, 28, 3)
    bench = got[("away", 6)]
    assert (bench.name, bench.played, bench.started) == ("Bench One", True, False)
    dnp = got[("away", 7)]
    assert (dnp.name, dnp.played, dnp.started, dnp.minutes, dnp.pts) == ("Sitting Out", False, False, None, None)

    reasons = sorted((r.page_url, r.reason, r.row_pos) for r in pages.page_quarantine(df).collect())
    assert reasons == [("p1", "bad_row", 8), ("p2", "truncated", None), ("p3", "missing_table", None),
                       ("p4", "fetch_failed", None)]
