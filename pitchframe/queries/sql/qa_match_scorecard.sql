WITH failing AS (
    -- include shared/failures
)
SELECT
    match_id, competition_id, season_id,
    count(*) FILTER (check_name[1] = '1') AS goal_mismatch,
    count(*) FILTER (check_name[1] = '2') AS events_after_red_card,
    count(*) FILTER (check_name[1] = '3') AS events_outside_sub_window,
    count(*) FILTER (check_name[1] = '4') AS bad_pass_recipient,
    count(*) FILTER (check_name[1] = '5') AS location_out_of_bounds,
    count(*) FILTER (check_name[1] = '6') AS broken_related_events,
    count(*) FILTER (check_name[1] = '7') AS time_goes_backwards,
    count(*) FILTER (check_name[1] = '8') AS incomplete_shots,
    count(check_name) = 0 AS passed
FROM stored_matches LEFT JOIN failing USING (match_id)
GROUP BY ALL
