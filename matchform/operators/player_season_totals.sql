-- uses: player_games
-- Season table of every player per club, without the clubs' own lines (DuckDB).
SELECT season, team, lower(trim(name)) AS name_key,
    count(DISTINCT game_id) FILTER (WHERE seconds_played > 0) AS games,
    count(DISTINCT game_id) FILTER (WHERE started) AS starts,
    sum(seconds_played)::BIGINT AS seconds_played,
    sum(fg)::BIGINT AS fg, sum(fga)::BIGINT AS fga, sum(fg3)::BIGINT AS fg3, sum(fg3a)::BIGINT AS fg3a, sum(ft)::BIGINT AS ft, sum(fta)::BIGINT AS fta, sum(orb)::BIGINT AS orb,
    sum(trb)::BIGINT AS trb, sum(ast)::BIGINT AS ast, sum(stl)::BIGINT AS stl, sum(blk)::BIGINT AS blk, sum(tov)::BIGINT AS tov, sum(pf)::BIGINT AS pf, sum(pts)::BIGINT AS pts,
    sum(pts) / nullif(count(DISTINCT game_id) FILTER (WHERE seconds_played > 0), 0) AS ppg,
    (sum(fg) + 0.5 * sum(fg3)) / nullif(sum(fga), 0) AS efg_pct
FROM player_games WHERE lower(trim(name)) IS DISTINCT FROM 'team' GROUP BY 1, 2, 3
