WITH flagged AS (
    SELECT *, (
        SELECT arg_max(linked.ts_ms, linked.idx)
        FROM stored_events AS linked
        WHERE (linked.match_id, linked.period_no) = (t.match_id, t.period_no)
            AND linked.idx < t.idx AND list_contains(t.related_events, linked.event_id)
    ) AS linked_ms
    FROM (
        -- include shared/timeline
    ) AS t
    WHERE drop_ms > 1000
)
SELECT
    match_id, idx, period_no, ts_ms, coalesce(linked_ms, prev_ts_ms) AS lower_ms, next_ts_ms AS upper_ms,
    lower_ms AS corrected_ms,
    if(ts_ms < 1000, 'time was reset to the start of the period', 'time jumped back')
        || '; set to that of ' || if(linked_ms IS NULL, 'the previous event', 'the linked event') AS reason
FROM flagged
