-- uses: player_games
-- Players missing from a club game, found by comparing it with each earlier game of the club (DuckDB).
WITH games AS (
    SELECT game_id, team, max(season) AS season, max(game_date) AS game_date FROM player_games GROUP BY 1, 2
), lines AS (
    SELECT g.*, lower(trim(p.name)) AS name_key, coalesce(sum(p.seconds_played), 0) AS seconds, coalesce(sum(p.pts), 0) AS pts
    FROM player_games p JOIN games g ON p.game_id IS NOT DISTINCT FROM g.game_id AND p.team IS NOT DISTINCT FROM g.team
    WHERE lower(trim(p.name)) IS DISTINCT FROM 'team' GROUP BY ALL
), earlier AS (
    SELECT g.game_id, g.team, l.name_key, sum(l.seconds) AS seconds, sum(l.pts) AS pts
    FROM games g JOIN lines l ON l.season = g.season AND l.team IS NOT DISTINCT FROM g.team
        AND (l.game_date < g.game_date OR l.game_date = g.game_date AND l.game_id < g.game_id)
    GROUP BY ALL
), compared AS (
    SELECT e.*, e.seconds > 0 AND coalesce(l.seconds, 0) = 0 AS absent
    FROM earlier e LEFT JOIN lines l ON l.game_id = e.game_id AND l.team IS NOT DISTINCT FROM e.team AND l.name_key IS NOT DISTINCT FROM e.name_key
)
SELECT g.season, g.game_date, g.game_id, g.team, count(*) FILTER (c.absent) AS absent_players,
    coalesce(sum(c.seconds) FILTER (c.absent), 0) / nullif(sum(c.seconds), 0) AS time_share,
    coalesce(sum(c.pts) FILTER (c.absent), 0) / nullif(sum(c.pts), 0) AS pts_share
FROM games g LEFT JOIN compared c ON c.game_id IS NOT DISTINCT FROM g.game_id AND c.team IS NOT DISTINCT FROM g.team
GROUP BY ALL
