-- uses: archive_player_games, odds_games
-- Form so far of both clubs for betting rows dated after the last archived game (DuckDB).
WITH clubs AS (
    SELECT season, game_date, game_id, team, sum(fg) AS fg, sum(fga) AS fga, sum(fg3) AS fg3, sum(fg3a) AS fg3a, sum(ft) AS ft, sum(fta) AS fta, sum(orb) AS orb, sum(trb) AS trb, sum(tov) AS tov, sum(pts) AS pts
    FROM archive_player_games GROUP BY 1, 2, 3, 4
), form AS (
    SELECT a.season, a.team, count(*) AS games, avg(a.fg3) AS avg_fg3, avg(a.fg3a) AS avg_fg3a, avg(a.pts) AS avg_pts,
        avg(a.fg3) / nullif(avg(a.fg3a), 0) AS fg3_pct,
        (avg(a.fg) + 0.5 * avg(a.fg3)) / nullif(avg(a.fga), 0) AS efg_pct,
        avg(a.ft) / nullif(avg(a.fga), 0) AS ft_factor,
        avg(a.tov) / nullif(avg(a.fga) + 0.44 * avg(a.fta) + avg(a.tov), 0) AS tov_pct,
        avg(a.orb) / nullif(avg(a.orb) + avg(b.trb - b.orb), 0) AS orb_pct,
        avg(a.trb - a.orb) / nullif(avg(b.orb) + avg(a.trb - a.orb), 0) AS drb_pct
    FROM clubs a LEFT JOIN clubs b ON a.game_id = b.game_id AND a.team <> b.team GROUP BY 1, 2
), coming AS (
    SELECT *, CAST(year(game_date) - CASE WHEN month(game_date) >= 8 THEN 0 ELSE 1 END AS INTEGER) AS season
    FROM odds_games WHERE game_id IS NOT NULL AND game_date > (SELECT max(game_date) FROM clubs)
)
SELECT o.row_no, o.game_id, o.season, o.game_date, o.home_team, o.away_team,
    coalesce(h.games, 0) AS games_home, coalesce(a.games, 0) AS games_away,
    h.avg_fg3 AS avg_fg3_home, h.fg3_pct AS fg3_pct_home, h.avg_fg3a AS avg_fg3a_home, h.drb_pct AS drb_pct_home, h.efg_pct AS efg_pct_home, h.ft_factor AS ft_factor_home, h.orb_pct AS orb_pct_home, h.avg_pts AS avg_pts_home, h.tov_pct AS tov_pct_home,
    a.avg_fg3 AS avg_fg3_away, a.fg3_pct AS fg3_pct_away, a.avg_fg3a AS avg_fg3a_away, a.drb_pct AS drb_pct_away, a.efg_pct AS efg_pct_away, a.ft_factor AS ft_factor_away, a.orb_pct AS orb_pct_away, a.avg_pts AS avg_pts_away, a.tov_pct AS tov_pct_away, o.spread
FROM coming o
LEFT JOIN form h ON h.season = o.season AND h.team = o.home_team
LEFT JOIN form a ON a.season = o.season AND a.team = o.away_team
