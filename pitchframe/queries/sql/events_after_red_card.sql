WITH dismissals AS (
    SELECT match_id, player_id, card, clock_minute AS card_minute, idx AS card_idx
    FROM stored_events
    WHERE list_contains(['Red Card', 'Second Yellow'], card)
)
SELECT match_id, player_id, dismissals.card, card_minute, idx, clock_minute, event_type
FROM dismissals JOIN stored_events USING (match_id, player_id)
WHERE card_idx < idx AND NOT list_contains(['Substitution', 'Player Off', 'Bad Behaviour'], event_type)
