-- uses: team_context
-- Distinct games, clubs and venues per season (DuckDB).
SELECT season, count(DISTINCT game_id) AS games, count(DISTINCT team) AS clubs,
       count(DISTINCT game_city) AS venues, count(*) AS team_rows
FROM team_context GROUP BY season
