-- Cells that are neither blank nor an optionally signed decimal integer (DuckDB).
WITH cells AS (
    UNPIVOT (SELECT seq, team_score, opp_score, fg, fga, fg3, fg3a, ft, fta, orb, trb, ast, stl, blk, tov, pf,
                    pts, plus_minus
             FROM player_lines WHERE trim(name) <> 'Reserves')
    ON COLUMNS(* EXCLUDE (seq)) INTO NAME "column" VALUE "value"
)
SELECT seq, "column", "value" FROM cells
WHERE "value" IS NOT NULL
  AND NOT regexp_full_match("value", '\s*')
  AND NOT regexp_full_match("value", '\s*[+-]?[0-9]+\s*')
