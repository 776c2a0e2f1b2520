-- uses: odds_games
-- Long-run residual over the export after its first four rows (DuckDB).
WITH r AS (
    SELECT CAST((away_score - home_score) - spread AS DOUBLE) AS x FROM odds_games
    WHERE row_no NOT IN (SELECT row_no FROM odds_games ORDER BY row_no LIMIT 4)
      AND away_score IS NOT NULL AND home_score IS NOT NULL AND spread IS NOT NULL
)
SELECT count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM r
