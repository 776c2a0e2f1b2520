-- uses: odds_games
-- First (0) or repeat (1) betting row within a game (DuckDB).
SELECT row_no, game_id, CAST(row_number() OVER (PARTITION BY game_id ORDER BY row_no) > 1 AS INTEGER) AS repeat
FROM odds_games WHERE game_id IS NOT NULL
