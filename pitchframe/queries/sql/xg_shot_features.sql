SELECT
    match_id, idx, player_name, x::DOUBLE AS x, y::DOUBLE AS y, shot_xg::DOUBLE AS provider_xg, goal,
    distance, angle, header, free_kick, first_time, under_pressure, counter
FROM (
    -- include shared/shots
)
