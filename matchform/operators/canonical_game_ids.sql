-- Raw id spellings mapped to the spelling on each game's lowest-seq line (DuckDB).
WITH spellings AS (
    SELECT game_id, min(seq) AS first_seq FROM player_lines GROUP BY game_id
), keyed AS (
    SELECT game_id,
        arg_min(game_id, first_seq) OVER (PARTITION BY split_part(game_id, '_', 1),
            least(split_part(game_id, '_', 2), split_part(game_id, '_', 3)),
            greatest(split_part(game_id, '_', 2), split_part(game_id, '_', 3))) AS canonical
    FROM spellings
)
SELECT game_id AS raw_id, canonical AS game_id, split_part(canonical, '_', 2) AS home_team,
       game_id <> canonical AS mirrored
FROM keyed
