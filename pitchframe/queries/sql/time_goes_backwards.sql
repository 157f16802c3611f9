SELECT match_id, period_no, idx, event_type, ts_ms, prev_ts_ms
FROM (
    -- include shared/timeline
)
WHERE drop_ms > 1000
