-- uses: team_games
-- Both clubs' sums per game with the home margin (DuckDB).
SELECT game_id, max(team) FILTER (WHERE is_home) AS home_team, max(team) FILTER (WHERE NOT is_home) AS away_team,
    sum(fg)::BIGINT AS fg, sum(fga)::BIGINT AS fga, sum(fg3)::BIGINT AS fg3, sum(fg3a)::BIGINT AS fg3a,
    sum(ft)::BIGINT AS ft, sum(fta)::BIGINT AS fta, sum(orb)::BIGINT AS orb, sum(trb)::BIGINT AS trb,
    sum(ast)::BIGINT AS ast, sum(stl)::BIGINT AS stl, sum(blk)::BIGINT AS blk, sum(tov)::BIGINT AS tov,
    sum(pf)::BIGINT AS pf, sum(pts)::BIGINT AS pts,
    max(pts) FILTER (WHERE is_home) - max(pts) FILTER (WHERE NOT is_home) AS margin
FROM team_games GROUP BY game_id
