-- uses: assemble_features
-- Each feature scaled to zero mean and unit population deviation over all rows (DuckDB).
SELECT game_id, season, [
    CASE WHEN stddev_pop(features[1]) OVER () > 0 THEN (features[1] - avg(features[1]) OVER ()) / stddev_pop(features[1]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[2]) OVER () > 0 THEN (features[2] - avg(features[2]) OVER ()) / stddev_pop(features[2]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[3]) OVER () > 0 THEN (features[3] - avg(features[3]) OVER ()) / stddev_pop(features[3]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[4]) OVER () > 0 THEN (features[4] - avg(features[4]) OVER ()) / stddev_pop(features[4]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[5]) OVER () > 0 THEN (features[5] - avg(features[5]) OVER ()) / stddev_pop(features[5]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[6]) OVER () > 0 THEN (features[6] - avg(features[6]) OVER ()) / stddev_pop(features[6]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[7]) OVER () > 0 THEN (features[7] - avg(features[7]) OVER ()) / stddev_pop(features[7]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[8]) OVER () > 0 THEN (features[8] - avg(features[8]) OVER ()) / stddev_pop(features[8]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[9]) OVER () > 0 THEN (features[9] - avg(features[9]) OVER ()) / stddev_pop(features[9]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[10]) OVER () > 0 THEN (features[10] - avg(features[10]) OVER ()) / stddev_pop(features[10]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[11]) OVER () > 0 THEN (features[11] - avg(features[11]) OVER ()) / stddev_pop(features[11]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[12]) OVER () > 0 THEN (features[12] - avg(features[12]) OVER ()) / stddev_pop(features[12]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[13]) OVER () > 0 THEN (features[13] - avg(features[13]) OVER ()) / stddev_pop(features[13]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[14]) OVER () > 0 THEN (features[14] - avg(features[14]) OVER ()) / stddev_pop(features[14]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[15]) OVER () > 0 THEN (features[15] - avg(features[15]) OVER ()) / stddev_pop(features[15]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[16]) OVER () > 0 THEN (features[16] - avg(features[16]) OVER ()) / stddev_pop(features[16]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[17]) OVER () > 0 THEN (features[17] - avg(features[17]) OVER ()) / stddev_pop(features[17]) OVER () ELSE 0.0 END,
    CASE WHEN stddev_pop(features[18]) OVER () > 0 THEN (features[18] - avg(features[18]) OVER ()) / stddev_pop(features[18]) OVER () ELSE 0.0 END
] AS features, label
FROM assemble_features
