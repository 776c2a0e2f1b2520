-- uses: model_table
-- Base feature arrays of the model rows without a missing feature, with the 0/1 label (DuckDB).
SELECT game_id, season, [
    CAST(avg_fg3_home AS DOUBLE),
    CAST(fg3_pct_home AS DOUBLE),
    CAST(avg_fg3a_home AS DOUBLE),
    CAST(drb_pct_home AS DOUBLE),
    CAST(efg_pct_home AS DOUBLE),
    CAST(ft_factor_home AS DOUBLE),
    CAST(orb_pct_home AS DOUBLE),
    CAST(avg_pts_home AS DOUBLE),
    CAST(tov_pct_home AS DOUBLE),
    CAST(avg_fg3_away AS DOUBLE),
    CAST(fg3_pct_away AS DOUBLE),
    CAST(avg_fg3a_away AS DOUBLE),
    CAST(drb_pct_away AS DOUBLE),
    CAST(efg_pct_away AS DOUBLE),
    CAST(ft_factor_away AS DOUBLE),
    CAST(orb_pct_away AS DOUBLE),
    CAST(avg_pts_away AS DOUBLE),
    CAST(tov_pct_away AS DOUBLE)
] AS features,
    CASE WHEN home_cover THEN 1.0 ELSE 0.0 END AS label
FROM model_table
WHERE avg_fg3_home IS NOT NULL
  AND fg3_pct_home IS NOT NULL
  AND avg_fg3a_home IS NOT NULL
  AND drb_pct_home IS NOT NULL
  AND efg_pct_home IS NOT NULL
  AND ft_factor_home IS NOT NULL
  AND orb_pct_home IS NOT NULL
  AND avg_pts_home IS NOT NULL
  AND tov_pct_home IS NOT NULL
  AND avg_fg3_away IS NOT NULL
  AND fg3_pct_away IS NOT NULL
  AND avg_fg3a_away IS NOT NULL
  AND drb_pct_away IS NOT NULL
  AND efg_pct_away IS NOT NULL
  AND ft_factor_away IS NOT NULL
  AND orb_pct_away IS NOT NULL
  AND avg_pts_away IS NOT NULL
  AND tov_pct_away IS NOT NULL
