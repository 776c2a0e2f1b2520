-- Typed betting-line rows with clubs resolved through aliases, then club names (DuckDB).
WITH lookup AS (
    SELECT lower(trim(full_name)) AS spelling, min(team) AS team FROM name_aliases GROUP BY 1
    UNION ALL
    SELECT lower(trim(team)), min(team) FROM teams
    WHERE lower(trim(team)) NOT IN (SELECT lower(trim(full_name)) FROM name_aliases) GROUP BY 1
), typed AS (
    SELECT o.*, split_part(trim(o.date), ' ', 1) AS day_text,
        TRY_CAST(split_part(split_part(trim(o.date), ' ', 2), ':', 1) AS INTEGER) AS game_hour
    FROM odds_lines o
), dated AS (
    SELECT *, try_strptime(split_part(day_text, '/', 1) || '/' || split_part(day_text, '/', 2) || '/' ||
        CASE WHEN length(split_part(day_text, '/', 3)) = 2 THEN '20' || split_part(day_text, '/', 3)
             ELSE split_part(day_text, '/', 3) END, '%m/%d/%Y')::DATE AS game_date
    FROM typed
)
SELECT d.row_no,
    strftime(d.game_date, '%-m/%-d/%Y') || '_' || h.team || '_' || a.team AS game_id,
    d.game_date, d.game_hour, h.team AS home_team, a.team AS away_team,
    TRY_CAST(d.home_score AS INTEGER) AS home_score, TRY_CAST(d.visitor_score AS INTEGER) AS away_score,
    TRY_CAST(d.home_opener AS DOUBLE) AS spread_open, TRY_CAST(d.home_closing_line AS DOUBLE) AS spread,
    TRY_CAST(d.home_juice AS INTEGER) AS home_juice, TRY_CAST(d.visitor_juice AS INTEGER) AS away_juice,
    TRY_CAST(d.opening_total AS DOUBLE) AS total_open, TRY_CAST(d.closing_total AS DOUBLE) AS total_close,
    TRY_CAST(d.over_juice AS INTEGER) AS over_juice, TRY_CAST(d.under_juice AS INTEGER) AS under_juice,
    TRY_CAST(d.home_ml_open AS INTEGER) AS home_ml_open, TRY_CAST(d.home_ml AS INTEGER) AS home_ml,
    TRY_CAST(d.visitor_ml_open AS INTEGER) AS away_ml_open, TRY_CAST(d.visitor_ml AS INTEGER) AS away_ml
FROM dated d
LEFT JOIN lookup h ON h.spelling = lower(trim(d.home_team))
LEFT JOIN lookup a ON a.spelling = lower(trim(d.visitor_team))
