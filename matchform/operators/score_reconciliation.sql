-- uses: archive_player_games, crawled_player_games, player_games, team_games, odds_games
-- Club games whose known scores are not all equal (DuckDB).
WITH recorded AS (
    SELECT game_id, team, max(team_score) AS recorded_score
    FROM (SELECT game_id, team, team_score FROM archive_player_games
          UNION ALL SELECT game_id, team, team_score FROM crawled_player_games) GROUP BY ALL
), export AS (
    SELECT game_id, arg_min(home_score, row_no) FILTER (WHERE home_score IS NOT NULL) AS home_score,
        arg_min(away_score, row_no) FILTER (WHERE away_score IS NOT NULL) AS away_score
    FROM odds_games WHERE game_id IS NOT NULL GROUP BY ALL
), unscored AS (
    SELECT game_id, team, count(*) AS n FROM player_games WHERE seconds_played > 0 AND pts IS NULL GROUP BY ALL
), scores AS (
    SELECT t.game_id, t.team, t.season, t.pts AS summed_pts, r.recorded_score,
        CASE WHEN t.is_home THEN e.home_score ELSE e.away_score END AS odds_score, coalesce(u.n, 0) AS lines_without_points
    FROM team_games t LEFT JOIN recorded r USING (game_id, team) LEFT JOIN export e USING (game_id)
    LEFT JOIN unscored u USING (game_id, team)
)
SELECT * FROM scores
WHERE summed_pts <> recorded_score OR summed_pts <> odds_score OR recorded_score <> odds_score
