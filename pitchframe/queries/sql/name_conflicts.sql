WITH mentions AS (
    SELECT 'team' AS entity, team_id AS entity_id, team AS entity_name
    FROM (
        -- include shared/sides
    )
    UNION ALL
    SELECT 'player', player_id, player_name FROM stored_lineups
)
SELECT
    entity, entity_id, entity_name, count(*) AS appearances,
    count(*) OVER (PARTITION BY entity, entity_id) AS names_of_id,
    count(*) OVER (PARTITION BY entity, entity_name) AS ids_of_name
FROM mentions
GROUP BY entity, entity_id, entity_name
QUALIFY names_of_id > 1 OR ids_of_name > 1
