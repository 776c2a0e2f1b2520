-- uses: boxscore_lines, scoreboard_games
-- Box-score lines joined to their scoreboard game (DuckDB).
SELECT g.season, g.game_date, g.game_id,
    CASE WHEN l.side = 'home' THEN g.home_team ELSE g.away_team END AS team,
    CASE WHEN l.side = 'home' THEN g.away_team ELSE g.home_team END AS opponent,
    l.name, l.started, l.side = 'home' AS is_home,
    CASE WHEN l.side = 'home' THEN g.home_score > g.away_score ELSE g.away_score > g.home_score END AS win,
    CASE WHEN l.side = 'home' THEN g.home_score ELSE g.away_score END AS team_score,
    CASE WHEN l.side = 'home' THEN g.away_score ELSE g.home_score END AS opp_score,
    CASE WHEN NOT l.played OR l.minutes IN ('', 'DNP') THEN 0
         WHEN regexp_full_match(l.minutes, '[0-9]+:[0-9]{1,2}')
         THEN CAST(split_part(l.minutes, ':', 1) AS INTEGER) * 60 + CAST(split_part(l.minutes, ':', 2) AS INTEGER)
    END AS seconds_played,
    l.plus_minus, l.fg, l.fga, l.fg3, l.fg3a, l.ft, l.fta, l.orb, l.trb, l.ast, l.stl, l.blk, l.tov, l.pf, l.pts
FROM boxscore_lines l JOIN scoreboard_games g ON l.page_url = g.box_url
