SELECT
    *,
    lag(idx) OVER in_order AS prev_idx,
    lag(ts_ms) OVER in_order AS prev_ts_ms,
    lag(ts_ms) OVER in_order - ts_ms AS drop_ms,
    lead(ts_ms) OVER in_order AS next_ts_ms,
    lead(event_type) OVER in_order AS next_type
FROM stored_events
WINDOW in_order AS (PARTITION BY match_id, period_no ORDER BY idx)
