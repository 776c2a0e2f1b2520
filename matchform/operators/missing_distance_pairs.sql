-- uses: team_context, distances
-- City pairs the travel features need without a known distance (DuckDB).
WITH needs AS (
    SELECT DISTINCT rid, a, b FROM (
        SELECT row_number() OVER () AS rid, game_city, team_city, last_city FROM team_context
    ) t, LATERAL (
        SELECT least(game_city, team_city) AS a, greatest(game_city, team_city) AS b
        WHERE game_city IS NOT NULL AND team_city IS NOT NULL AND game_city <> team_city
        UNION ALL
        SELECT least(game_city, last_city), greatest(game_city, last_city)
        WHERE game_city IS NOT NULL AND last_city IS NOT NULL AND game_city <> last_city
    )
)
SELECT a AS city_a, b AS city_b, count(*) AS uses FROM needs
WHERE (a, b) NOT IN (SELECT (city_a, city_b) FROM distances)
GROUP BY a, b
