-- uses: feature_matrix
-- Spread residual described per season and over all seasons (DuckDB).
WITH r AS (
    SELECT season, CAST(away_margin - spread AS DOUBLE) AS x FROM feature_matrix
    WHERE away_margin IS NOT NULL AND spread IS NOT NULL
)
SELECT season, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM r GROUP BY ROLLUP (season)
