-- uses: feature_matrix
-- Residual and labels per matchup row, keeping pushes and missing lines (DuckDB).
SELECT game_id, away_margin, spread, away_margin - spread AS residual, away_margin <= spread AS home_cover,
    away_margin = spread AS push,
    CASE WHEN spread IS NULL OR away_margin IS NULL THEN NULL
         WHEN spread <> 0 AND sign(away_margin) = sign(spread) AND abs(away_margin) > abs(spread) THEN 1 ELSE 0 END AS favorite_cover
FROM feature_matrix
