-- Box-score pages to player lines (DuckDB; regular-expression extraction).
WITH latest AS (
    SELECT * FROM boxscore_pages WHERE http_status = 200 AND html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC) = 1
), readable AS (
    SELECT page_url, regexp_extract_all(html, '(?s)<table[^>]*>(.*?)</table>', 1) AS tables FROM latest
    WHERE contains(html, '</html>')
), sided AS (
    SELECT page_url, 'away' AS side, tables[1] AS t FROM readable WHERE len(tables) >= 3
    UNION ALL
    SELECT page_url, 'home' AS side, tables[3] AS t FROM readable WHERE len(tables) >= 3
), rows_ AS (
    SELECT page_url, side, regexp_extract_all(regexp_extract(t, '(?s)<tbody[^>]*>(.*?)</tbody>', 1), '(?s)<tr[^>]*>(.*?)</tr>', 1) AS trs
    FROM sided
), body AS (
    SELECT page_url, side, CAST(i - 1 AS INTEGER) AS row_pos,
        trim(regexp_replace(regexp_extract(trs[i], '(?s)<th[^>]*>(.*?)</th>', 1), '<[^>]*>', '', 'g')) AS name,
        list_transform(regexp_extract_all(trs[i], '(?s)<td[^>]*>(.*?)</td>', 1), lambda c: trim(regexp_replace(c, '<[^>]*>', '', 'g'))) AS cells
    FROM rows_, unnest(range(1, len(trs) + 1)) AS r(i)
), ok AS (
    SELECT *, len(cells) >= 20 AS played FROM body
    WHERE name NOT IN ('Reserves', 'Team Totals') AND (len(cells) <= 1 OR len(cells) >= 20)
)
SELECT page_url, side, row_pos, name, played, row_pos < 5 AND played AS started,
    CASE WHEN played THEN cells[1] END AS minutes,
    CASE WHEN played THEN TRY_CAST(cells[2] AS INTEGER) END AS fg,
    CASE WHEN played THEN TRY_CAST(cells[3] AS INTEGER) END AS fga,
    CASE WHEN played THEN TRY_CAST(cells[5] AS INTEGER) END AS fg3,
    CASE WHEN played THEN TRY_CAST(cells[6] AS INTEGER) END AS fg3a,
    CASE WHEN played THEN TRY_CAST(cells[8] AS INTEGER) END AS ft,
    CASE WHEN played THEN TRY_CAST(cells[9] AS INTEGER) END AS fta,
    CASE WHEN played THEN TRY_CAST(cells[11] AS INTEGER) END AS orb,
    CASE WHEN played THEN TRY_CAST(cells[13] AS INTEGER) END AS trb,
    CASE WHEN played THEN TRY_CAST(cells[14] AS INTEGER) END AS ast,
    CASE WHEN played THEN TRY_CAST(cells[15] AS INTEGER) END AS stl,
    CASE WHEN played THEN TRY_CAST(cells[16] AS INTEGER) END AS blk,
    CASE WHEN played THEN TRY_CAST(cells[17] AS INTEGER) END AS tov,
    CASE WHEN played THEN TRY_CAST(cells[18] AS INTEGER) END AS pf,
    CASE WHEN played THEN TRY_CAST(cells[19] AS INTEGER) END AS pts,
    CASE WHEN played THEN TRY_CAST(cells[20] AS INTEGER) END AS plus_minus
FROM ok
