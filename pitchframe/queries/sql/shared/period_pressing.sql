WITH sides AS (
    -- include shared/sides
), flagged AS (
    SELECT
        match_id, period_no, team_id AS acting_team_id,
        event_type = 'Pass' AND x < 72
            AND list_contains(['Corner', 'Free Kick', 'Throw-in', 'Goal Kick', 'Kick Off'], pass_type) IS NOT TRUE
            AS is_pass,
        x > 48 AND CASE event_type
            WHEN 'Duel' THEN duel_type = 'Tackle'
            ELSE list_contains(['Interception', 'Foul Committed', 'Dribbled Past'], event_type)
        END AS is_action
    FROM (
        -- include shared/promoted_events
    )
    WHERE period_no < 5
)
SELECT
    match_id, side, period_no, team,
    count(*) FILTER (is_pass AND acting_team_id = opp_id) AS opp_passes,
    count(*) FILTER (is_action AND acting_team_id = team_id) AS def_actions
FROM sides JOIN flagged USING (match_id)
GROUP BY ALL
