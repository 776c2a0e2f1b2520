-- uses: model_table, assemble_features
-- Per season and label, rows in date then id order cut into six consecutive groups, larger first (DuckDB).
WITH dated AS (
    SELECT a.game_id, a.season, a.label, d.game_date
    FROM assemble_features a JOIN (SELECT DISTINCT game_id, game_date FROM model_table) d USING (game_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY season, label ORDER BY game_date, game_id) - 1 AS pos,
        count(*) OVER (PARTITION BY season, label) AS n
    FROM dated
), sized AS (
    SELECT *, n // 6 AS q, n % 6 AS r FROM ranked
)
SELECT game_id, season, label,
    CAST(CASE WHEN pos < r * (q + 1) THEN pos // (q + 1) ELSE r + (pos - r * (q + 1)) // q END AS INTEGER) AS fold
FROM sized
