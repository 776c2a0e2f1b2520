-- uses: feature_matrix
-- Home cover rate per home club and season over labelled rows (DuckDB).
SELECT team_home AS team, season, count(*) AS n, count(*) FILTER (WHERE away_margin < spread) AS covers,
       count(*) FILTER (WHERE away_margin < spread) / count(*) AS rate
FROM feature_matrix WHERE spread IS NOT NULL AND away_margin <> spread
GROUP BY team_home, season
