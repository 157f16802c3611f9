WITH drops AS (
    -- include shared/timeline
)
SELECT
    tolerance_ms, count(match_id) AS failures, count(DISTINCT match_id) AS matches,
    count(match_id) / (SELECT nullif(count(drop_ms), 0) FROM drops) AS share
FROM (SELECT unnest([0, 100, 500, 1000, 5000, 60000])::BIGINT AS tolerance_ms)
LEFT JOIN drops ON drop_ms > tolerance_ms
GROUP BY tolerance_ms
