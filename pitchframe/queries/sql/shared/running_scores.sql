WITH scorers AS (
    SELECT match_id, count(*) AS n_events, list(team_id) FILTER (
        period_no < 5 AND CASE event_type WHEN 'Shot' THEN shot_outcome = 'Goal' ELSE event_type = 'Own Goal For' END
    ) AS teams
    FROM stored_events
    GROUP BY match_id
)
SELECT
    stored_matches.*, n_events,
    len([team FOR team IN coalesce(teams, []) IF team = home_team_id]) AS home_from_events,
    len([team FOR team IN coalesce(teams, []) IF team = away_team_id]) AS away_from_events,
    (home_from_events, away_from_events) = (home_score, away_score) AS agrees
FROM stored_matches LEFT JOIN scorers USING (match_id)
