"""Approximate statistics stay within their stated error of exact answers computed by DuckDB."""

from __future__ import annotations

import bisect
import os

from compare import duckdb_rows
from matchform.plans import jobs


def test_residual_quantiles_rank_error_within_one_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    sql = """
        WITH o AS (SELECT TRY_CAST(home_score AS INTEGER) AS h, TRY_CAST(visitor_score AS INTEGER) AS a,
                          TRY_CAST(home_closing_line AS DOUBLE) AS s FROM odds_lines)
        SELECT CAST(a - h AS DOUBLE) - s FROM o WHERE a IS NOT NULL AND h IS NOT NULL AND s IS NOT NULL
    """
    values = sorted(r[0] for r in duckdb_rows(sql, base)[1])
    n = len(values)
    got = jobs.approx_residual_quantiles(spark, base).collect()
    assert [r.p for r in got] == [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    for r in got:
        lo, hi = bisect.bisect_left(values, r.value), bisect.bisect_right(values, r.value)
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.p, r.value)


def test_distinct_players_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    sql = """
        SELECT t.league,
               CAST(CASE WHEN month(d) >= 8 THEN year(d) ELSE year(d) - 1 END AS INTEGER) AS season,
               count(DISTINCT lower(trim(p.name))) AS players
        FROM (SELECT *, try_strptime(game_date, '%m/%d/%Y')::DATE AS d FROM player_lines) p
        JOIN teams t USING (team)
        WHERE lower(trim(p.name)) NOT IN ('team', 'reserves')
        GROUP BY ALL
    """
    exact = {(r[0], r[1]): r[2] for r in duckdb_rows(sql, base)[1]}
    got = {(r.league, r.season): r.players for r in jobs.approx_distinct_players(spark, base).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)
