-- uses: team_games, odds_games
-- Games, clubs, scoring, home wins and line coverage per league and season (DuckDB).
WITH lined AS (SELECT DISTINCT game_id FROM odds_games WHERE game_id IS NOT NULL)
SELECT l.league, t.season, count(DISTINCT t.game_id) AS games, count(DISTINCT t.team) AS clubs,
    avg(t.pts) AS mean_points,
    count(*) FILTER (WHERE t.is_home AND t.win) / count(*) FILTER (WHERE t.is_home) AS home_win_share,
    count(DISTINCT CASE WHEN o.game_id IS NOT NULL THEN t.game_id END) / count(DISTINCT t.game_id) AS with_line_share
FROM team_games t JOIN teams l USING (team) LEFT JOIN lined o ON o.game_id = t.game_id
GROUP BY l.league, t.season
