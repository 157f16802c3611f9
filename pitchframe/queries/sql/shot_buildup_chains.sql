WITH RECURSIVE links AS (
    -- include shared/links
), parents AS (
    SELECT links.match_id, links.idx AS at_idx, max(other_idx) AS parent_idx
    FROM links
    JOIN stored_events AS child USING (match_id, idx)
    JOIN stored_events AS parent ON parent.match_id = links.match_id AND parent.idx = other_idx
    WHERE other_idx < links.idx AND parent.period_no = child.period_no AND parent.team_id = child.team_id
    GROUP BY ALL
), walk AS (
    SELECT match_id, idx AS shot_idx, idx AS at_idx FROM stored_events WHERE event_type = 'Shot'
    UNION ALL
    SELECT match_id, shot_idx, parent_idx FROM walk JOIN parents USING (match_id, at_idx)
)
SELECT
    walk.match_id, shot_idx AS idx, min(at_idx) AS origin_idx, arg_min(event_type, at_idx) AS origin_type,
    count(*) - 1 AS hops, count(*) FILTER (event_type = 'Pass') AS n_passes,
    arg_max(ts_ms, at_idx) - arg_min(ts_ms, at_idx) AS duration_ms
FROM walk JOIN stored_events AS e ON e.match_id = walk.match_id AND e.idx = at_idx
GROUP BY walk.match_id, shot_idx
