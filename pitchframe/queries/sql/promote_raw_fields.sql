SELECT event_id, match_id, idx, replacement_id, pass_type, duel_type, shot_first_time
FROM (
    -- include shared/promoted_events
)
