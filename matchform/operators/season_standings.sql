-- uses: team_games
-- Final table per league and season (DuckDB).
WITH g AS (
    SELECT l.league, t.season, t.team, count(*) AS games, count(*) FILTER (WHERE t.win) AS wins,
        avg(t.pts) AS ppg, avg(t.opp_pts) AS opp_ppg,
        (sum(t.fg) + 0.5 * sum(t.fg3)) / nullif(sum(t.fga), 0) AS efg_pct
    FROM team_games t JOIN teams l USING (team) GROUP BY ALL
)
SELECT league, season, team, games, wins, wins / games AS win_pct, ppg, opp_ppg, efg_pct,
       CAST(rank() OVER (PARTITION BY league, season ORDER BY wins / games DESC) AS INTEGER) AS rank
FROM g
