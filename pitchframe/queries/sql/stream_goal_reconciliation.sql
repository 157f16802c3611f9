SELECT match_id, n_events, home_from_events, away_from_events, agrees
FROM (
    -- include shared/running_scores
)
WHERE n_events > 0
