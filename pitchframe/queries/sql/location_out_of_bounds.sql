SELECT match_id, idx, clock_minute, event_type, COLUMNS('^(end_)?[xy]$')::DOUBLE
FROM stored_events
WHERE least(x, y, end_x, end_y) < 0 OR greatest(x, end_x) > 120 OR greatest(y, end_y) > 80
