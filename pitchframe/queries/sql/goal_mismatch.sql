SELECT match_id, home_team, away_team, home_score, home_from_events, away_score, away_from_events
FROM (
    -- include shared/running_scores
)
WHERE NOT agrees
