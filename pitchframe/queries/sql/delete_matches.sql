WITH marked AS (
    SELECT *, match_id IN (SELECT match_id FROM withdrawn_matches) AS deleted
    FROM (
        -- include store_reset_and_write
    )
)
SELECT
    match_id, deleted,
    if(deleted, 0, n_events) AS events_left, if(deleted, 0, n_players) AS players_left,
    if(deleted, n_events, 0) AS events_removed, if(deleted, n_players, 0) AS players_removed
FROM marked
