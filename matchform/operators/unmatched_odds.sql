-- uses: odds_games, team_games
-- Betting rows without a club game, and club games without a betting row (DuckDB).
SELECT 'odds_only' AS kind, row_no, game_id FROM odds_games
WHERE game_id IS NULL OR game_id NOT IN (SELECT game_id FROM team_games)
UNION ALL
SELECT DISTINCT 'game_only', CAST(NULL AS BIGINT), game_id FROM team_games
WHERE game_id NOT IN (SELECT game_id FROM odds_games WHERE game_id IS NOT NULL)
