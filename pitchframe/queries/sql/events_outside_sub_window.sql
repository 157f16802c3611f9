WITH bench_spells AS (
    SELECT
        match_id, idx AS sub_idx, clock_minute AS sub_minute,
        unnest(['before coming on', 'after going off']) AS issue,
        unnest([replacement_id, player_id]) AS player_id,
        unnest([-1, 1]) AS direction
    FROM (
        -- include shared/promoted_events
    )
    WHERE event_type = 'Substitution'
)
SELECT match_id, issue, player_id, sub_minute, clock_minute, event_type
FROM bench_spells JOIN stored_events USING (match_id, player_id)
WHERE sign(idx::BIGINT - sub_idx) = direction AND event_type <> 'Bad Behaviour'
