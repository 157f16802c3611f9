WITH reasons AS (
    SELECT unnest([
        'shootout', 'no_shot_type', 'penalty', 'not_in_lineup', 'no_outcome', 'no_feature', 'no_provider_xg', 'used'
    ]) AS reason, unnest(range(1, 9)) AS priority
), attempts AS (
    SELECT event_id, shot_outcome, list_position([
        period_no >= 5,
        shot_type IS NULL,
        shot_type = 'Penalty',
        NOT EXISTS (FROM stored_lineups AS l WHERE l.match_id = shot.match_id AND l.player_id = shot.player_id),
        shot_outcome IS NULL,
        x + y IS NULL OR shot_body_part || play_pattern IS NULL,
        shot_xg IS NULL,
        true
    ], true) AS priority
    FROM stored_events AS shot
    WHERE event_type = 'Shot'
)
SELECT reason, count(event_id) AS shots, count(*) FILTER (shot_outcome = 'Goal') AS goals
FROM reasons LEFT JOIN attempts USING (priority)
GROUP BY reason
