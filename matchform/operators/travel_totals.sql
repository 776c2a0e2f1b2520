-- uses: team_context
-- Kilometres, unknown legs, road games and moves per club and season (DuckDB).
SELECT team, season, sum(distance_from_last_game) AS km,
    count(*) FILTER (WHERE game_number > 1 AND distance_from_last_game IS NULL) AS unknown_legs,
    count(*) FILTER (WHERE game_city <> team_city) AS road_games,
    count(*) FILTER (WHERE back_to_back_road) AS back_to_back_road,
    count(*) FILTER (WHERE moved_overnight) AS moved_overnight
FROM team_context GROUP BY team, season
