WITH arrivals AS (
    SELECT 'events' AS kind, delivery_id, file_path, landed_at FROM event_files
    UNION ALL
    SELECT 'lineups', delivery_id, file_path, landed_at FROM lineup_files
), firsts AS (
    SELECT *, try_cast(regexp_extract(file_path, '^' || kind || '/(0|[1-9]\d*)\.json$', 1) AS BIGINT) AS match_id
    FROM arrivals
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at, delivery_id) = 1
)
SELECT
    match_id, e.delivery_id AS events_delivery_id, l.delivery_id AS lineups_delivery_id,
    CASE WHEN e.kind IS NULL THEN 'no_events' WHEN l.kind IS NULL THEN 'no_lineups' ELSE 'ready' END AS state,
    abs(epoch_us(e.landed_at) - epoch_us(l.landed_at)) // 1000000 AS wait_seconds
FROM (FROM firsts WHERE kind = 'events') AS e
FULL JOIN (FROM firsts WHERE kind = 'lineups') AS l USING (match_id)
