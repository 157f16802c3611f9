WITH shots AS (
    SELECT *, match_date <= (SELECT quantile_disc(match_date, 0.5) FROM stored_matches) AS is_training
    FROM (
        -- include shared/shots
    ) JOIN stored_matches USING (match_id)
), cells AS (
    SELECT
        match_id, idx, is_training, unnest(range(7)) AS feature,
        unnest([distance, angle, header::INT, free_kick::INT, first_time::INT, under_pressure::INT, counter::INT]) AS v
    FROM shots
), moments AS (
    SELECT feature, avg(v) AS mean, if(count(DISTINCT v) = 1, 1, stddev_pop(v)) AS scale
    FROM cells
    WHERE is_training
    GROUP BY feature
), scaled AS (
    SELECT match_id, idx, is_training, list((v - mean) / scale ORDER BY feature) AS z
    FROM cells LEFT JOIN moments USING (feature)
    GROUP BY ALL
)
SELECT
    match_id, idx, is_training, z[1] AS z_distance, z[2] AS z_angle, z[3] AS z_header, z[4] AS z_free_kick,
    z[5] AS z_first_time, z[6] AS z_under_pressure, z[7] AS z_counter
FROM scaled
