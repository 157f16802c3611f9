WITH failing AS (
    SELECT '1 goal_mismatch' AS check_name, match_id FROM (
        -- include goal_mismatch
    ) UNION ALL BY NAME SELECT '2 events_after_red_card' AS check_name, * FROM (
        -- include events_after_red_card
    ) UNION ALL BY NAME SELECT '3 events_outside_sub_window' AS check_name, * FROM (
        -- include events_outside_sub_window
    ) UNION ALL BY NAME SELECT '4 bad_pass_recipient' AS check_name, * FROM (
        -- include bad_pass_recipient
    ) UNION ALL BY NAME SELECT '5 location_out_of_bounds' AS check_name, * FROM (
        -- include location_out_of_bounds
    ) UNION ALL BY NAME SELECT '6 broken_related_events' AS check_name, * FROM (
        -- include broken_related_events
    ) UNION ALL BY NAME SELECT '7 time_goes_backwards' AS check_name, * FROM (
        -- include time_goes_backwards
    ) UNION ALL BY NAME SELECT '8 incomplete_shots' AS check_name, * FROM (
        -- include incomplete_shots
    )
)
SELECT check_name, match_id, match_date, home_team, away_team, idx, clock_minute, player_id, event_type
FROM failing LEFT JOIN stored_matches USING (match_id)
