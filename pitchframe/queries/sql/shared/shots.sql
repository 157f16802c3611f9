SELECT
    match_id, idx, shot.team_id, player_id, player_name, x, y, shot_xg,
    shot_outcome = 'Goal' AS goal,
    sqrt((120 - x) ** 2 + (y - 40) ** 2) AS distance,
    atan2(8 * (120 - x), (120 - x) * (120 - x) + (y - 40) * (y - 40) - 16) AS angle,
    shot_body_part = 'Head' AS header,
    shot_type = 'Free Kick' AS free_kick,
    shot_first_time IS TRUE AS first_time,
    under_pressure,
    play_pattern = 'From Counter' AS counter
FROM (
    -- include shared/promoted_events
) AS shot
JOIN stored_lineups USING (match_id, player_id)
WHERE event_type = 'Shot' AND period_no < 5 AND shot_type <> 'Penalty'
    AND x + y + shot_xg IS NOT NULL AND shot_outcome || shot_body_part || play_pattern IS NOT NULL
