SELECT '1 goal_mismatch' AS check_name, match_id FROM (
    -- include goal_mismatch
) UNION ALL SELECT '2 events_after_red_card', match_id FROM (
    -- include events_after_red_card
) UNION ALL SELECT '3 events_outside_sub_window', match_id FROM (
    -- include events_outside_sub_window
) UNION ALL SELECT '4 bad_pass_recipient', match_id FROM (
    -- include bad_pass_recipient
) UNION ALL SELECT '5 location_out_of_bounds', match_id FROM (
    -- include location_out_of_bounds
) UNION ALL SELECT '6 broken_related_events', match_id FROM (
    -- include broken_related_events
) UNION ALL SELECT '7 time_goes_backwards', match_id FROM (
    -- include time_goes_backwards
) UNION ALL SELECT '8 incomplete_shots', match_id FROM (
    -- include incomplete_shots
)
