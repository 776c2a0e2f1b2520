-- uses: feature_matrix
-- Home cover rates by schedule situation (DuckDB).
WITH lab AS (
    SELECT *, away_margin < spread AS home_cover FROM feature_matrix
    WHERE spread IS NOT NULL AND away_margin <> spread
), s AS (
    SELECT 'rest_edge' AS dimension, CAST(CAST(sign(rest_days_home - rest_days_away) AS INTEGER) AS VARCHAR) AS value, home_cover FROM lab
    UNION ALL SELECT 'away_back_to_back', CAST(back_to_back_road_away AS VARCHAR), home_cover FROM lab
    UNION ALL SELECT 'away_zone_shift', CAST(time_zone_diff_away AS VARCHAR), home_cover FROM lab
    UNION ALL SELECT 'high_venue', CAST(high_elevation_home AS VARCHAR), home_cover FROM lab
)
SELECT dimension, value, count(*) AS n, count(*) FILTER (WHERE home_cover) AS covers,
       count(*) FILTER (WHERE home_cover) / count(*) AS rate
FROM s WHERE value IS NOT NULL GROUP BY dimension, value
