SELECT match_id, home_team, away_team, n_events
FROM (
    -- include store_reset_and_write
)
