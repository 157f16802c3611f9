WITH expected AS (
    SELECT
        match_id, idx, period_no, ts_ms, clock_minute, clock_second,
        start + floor(ts_ms / 60000)::BIGINT AS expected_minute,
        if(start IS NULL, NULL, floor(ts_ms / 1000) - 60 * floor(ts_ms / 60000))::BIGINT AS expected_second
    FROM stored_events
    LEFT JOIN (VALUES (1, 0), (2, 45), (3, 90), (4, 105), (5, 120)) AS periods (period_no, start) USING (period_no)
)
SELECT *
FROM expected
WHERE expected_minute IS NULL OR clock_minute <> expected_minute OR clock_second <> expected_second
