WITH variables AS (
    SELECT
        unnest(['distance', 'angle', 'header', 'free_kick', 'first_time', 'under_pressure', 'counter', 'goal']) AS name,
        unnest(range(1, 9)) AS slot
), shots AS (
    SELECT [distance, angle] || [header, free_kick, first_time, under_pressure, counter, goal]::DOUBLE[] AS v
    FROM (
        -- include shared/shots
    )
)
SELECT
    a.name AS variable_a, b.name AS variable_b, count(v) AS shots,
    if(count(DISTINCT v[a.slot]) > 1 AND count(DISTINCT v[b.slot]) > 1, corr(v[a.slot], v[b.slot]), NULL) AS correlation
FROM variables AS a
JOIN variables AS b ON a.slot < b.slot
LEFT JOIN shots ON true
GROUP BY ALL
