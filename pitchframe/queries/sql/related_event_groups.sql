WITH RECURSIVE links AS (
    -- include shared/links
), reachable AS (
    SELECT match_id, idx AS start_idx, idx FROM links GROUP BY ALL HAVING min(other_idx) >= idx
    UNION
    SELECT match_id, start_idx, other_idx FROM reachable JOIN links USING (match_id, idx)
), members AS (
    SELECT match_id, idx, min(start_idx) AS first_idx FROM reachable GROUP BY ALL
)
SELECT
    match_id, first_idx, max(idx) AS last_idx, count(*) AS n_events,
    count(*) FILTER (event_type = 'Pass') AS n_passes, count(*) FILTER (event_type = 'Shot') AS n_shots,
    coalesce(sum(shot_xg), 0)::DOUBLE AS total_xg
FROM members JOIN stored_events USING (match_id, idx)
GROUP BY ALL
HAVING count(*) > 1
