SELECT match_id, period_no, idx, ts_ms, prev_idx, prev_ts_ms
FROM (
    -- include shared/timeline
)
WHERE drop_ms > 1000
