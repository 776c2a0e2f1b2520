-- uses: team_context
-- Rest-day distribution per season (DuckDB).
SELECT season, rest_days, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY season) AS share
FROM team_context GROUP BY season, rest_days
