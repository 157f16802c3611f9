SELECT unnest([
    '1 goal_mismatch', '2 events_after_red_card', '3 events_outside_sub_window', '4 bad_pass_recipient',
    '5 location_out_of_bounds', '6 broken_related_events', '7 time_goes_backwards', '8 incomplete_shots'
]) AS check_name
