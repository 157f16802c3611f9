WITH shots AS (
    SELECT goal, shot_xg, row_number() OVER (ORDER BY shot_xg) - 1 AS place, lead(shot_xg) OVER (ORDER BY shot_xg) AS next
    FROM (
        -- include shared/shots
    )
), positions AS (
    SELECT unnest(range(11)) * (count(*) - 1) AS tenths FROM shots
), edges AS (
    SELECT DISTINCT shot_xg + coalesce(next - shot_xg, 0) * (tenths % 10) * 0.1 AS edge
    FROM positions JOIN shots ON place = tenths // 10
), bins AS (
    SELECT (row_number() OVER (ORDER BY edge) - 1)::INT AS bin, edge AS low, lead(edge) OVER (ORDER BY edge) AS high
    FROM edges
)
SELECT
    bin, low::DOUBLE AS lower_edge, high::DOUBLE AS upper_edge, count(*) AS shots, count(*) FILTER (goal) AS goals,
    avg(shot_xg) AS predicted, avg(goal::INT) AS actual
FROM bins JOIN shots ON shot_xg <= high AND (shot_xg > low OR bin = 0)
GROUP BY ALL
