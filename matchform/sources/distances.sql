-- Routing responses to one distance per unordered city pair, latest response wins (DuckDB).
WITH parsed AS (
    SELECT least(city_a, city_b) AS a, greatest(city_a, city_b) AS b, requested_at,
        replace(trim(json_extract_string(body, '$.rows[0].elements[0].distance.text')), ',', '') AS t
    FROM distance_responses
), valued AS (
    SELECT a, b, requested_at,
        CASE lower(regexp_extract(t, '^([0-9]+(\.[0-9]+)?)\s*([a-zA-Z]*)$', 3))
            WHEN 'm' THEN TRY_CAST(regexp_extract(t, '^([0-9]+(\.[0-9]+)?)\s*([a-zA-Z]*)$', 1) AS DOUBLE) / 1000
            WHEN 'km' THEN TRY_CAST(regexp_extract(t, '^([0-9]+(\.[0-9]+)?)\s*([a-zA-Z]*)$', 1) AS DOUBLE)
            WHEN '' THEN TRY_CAST(regexp_extract(t, '^([0-9]+(\.[0-9]+)?)\s*([a-zA-Z]*)$', 1) AS DOUBLE)
        END AS d
    FROM parsed
)
SELECT a AS city_a, b AS city_b, d AS distance_km FROM valued WHERE d IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY requested_at DESC) = 1
