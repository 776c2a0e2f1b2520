-- Archived player lines as typed player-game rows (DuckDB).
WITH kept AS (
    SELECT * FROM player_lines WHERE trim(name) NOT IN ('Reserves', 'Team Totals')
), keyed AS (
    SELECT *,
        arg_min(game_id, seq) OVER (PARTITION BY game_date, least(team, opponent), greatest(team, opponent)) AS cid,
        row_number() OVER (
            PARTITION BY game_date, least(team, opponent), greatest(team, opponent), team, lower(trim(name))
            ORDER BY seq DESC) AS rn
    FROM kept
), typed AS (
    SELECT *, try_strptime(game_date, '%m/%d/%Y')::DATE AS d FROM keyed WHERE rn = 1
)
SELECT
    CAST(CASE WHEN month(d) >= 8 THEN year(d) ELSE year(d) - 1 END AS INTEGER) AS season,
    d AS game_date, cid AS game_id, team, opponent, trim(name) AS name, started,
    team = split_part(cid, '_', 2) AS is_home,
    CASE outcome WHEN 'winner' THEN true WHEN 'loser' THEN false END AS win,
    TRY_CAST(team_score AS INTEGER) AS team_score,
    TRY_CAST(opp_score AS INTEGER) AS opp_score,
    CASE WHEN minutes IS NULL OR trim(minutes) IN ('', 'DNP') THEN 0
         WHEN regexp_full_match(trim(minutes), '[0-9]+:[0-9]{1,2}')
         THEN CAST(split_part(trim(minutes), ':', 1) AS INTEGER) * 60 + CAST(split_part(trim(minutes), ':', 2) AS INTEGER)
    END AS seconds_played,
    TRY_CAST(plus_minus AS INTEGER) AS plus_minus,
    TRY_CAST(fg AS INTEGER) AS fg, TRY_CAST(fga AS INTEGER) AS fga,
    TRY_CAST(fg3 AS INTEGER) AS fg3, TRY_CAST(fg3a AS INTEGER) AS fg3a,
    TRY_CAST(ft AS INTEGER) AS ft, TRY_CAST(fta AS INTEGER) AS fta,
    TRY_CAST(orb AS INTEGER) AS orb, TRY_CAST(trb AS INTEGER) AS trb,
    TRY_CAST(ast AS INTEGER) AS ast, TRY_CAST(stl AS INTEGER) AS stl,
    TRY_CAST(blk AS INTEGER) AS blk, TRY_CAST(tov AS INTEGER) AS tov,
    TRY_CAST(pf AS INTEGER) AS pf, TRY_CAST(pts AS INTEGER) AS pts
FROM typed
