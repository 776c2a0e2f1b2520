-- Every distinct club spelling of the export, resolved through aliases then club names (DuckDB).
WITH names AS (
    SELECT home_team AS raw_name FROM odds_lines UNION ALL SELECT visitor_team FROM odds_lines
), lookup AS (
    SELECT lower(trim(full_name)) AS spelling, min(team) AS team, 'alias' AS via FROM name_aliases GROUP BY 1
    UNION ALL
    SELECT lower(trim(team)), min(team), 'club' FROM teams
    WHERE lower(trim(team)) NOT IN (SELECT lower(trim(full_name)) FROM name_aliases) GROUP BY 1
)
SELECT n.raw_name, l.team, coalesce(l.via, 'none') AS via, count(*) AS rows
FROM names n LEFT JOIN lookup l ON l.spelling = lower(trim(n.raw_name))
GROUP BY n.raw_name, l.team, l.via
