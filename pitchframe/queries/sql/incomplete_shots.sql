SELECT match_id, idx, clock_minute, player_id, shot_xg::DOUBLE AS shot_xg, x::DOUBLE AS x, y::DOUBLE AS y, shot_outcome
FROM stored_events
WHERE event_type = 'Shot' AND (shot_xg + x IS NULL OR shot_outcome IS NULL)
