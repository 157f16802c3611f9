WITH passes AS (
    SELECT match_id, idx, clock_minute, team_id, player_id, pass_recipient_id, (
        SELECT squad.team_id
        FROM stored_lineups AS squad
        WHERE (squad.match_id, squad.player_id) = (pass.match_id, pass.pass_recipient_id)
    ) AS recipient_team_id
    FROM stored_events AS pass
    WHERE event_type = 'Pass' AND pass_recipient_id IS NOT NULL
)
SELECT * FROM passes WHERE recipient_team_id IS DISTINCT FROM team_id
