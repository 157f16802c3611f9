SELECT DISTINCT match_id, unnest([source.idx, target.idx]) AS idx, unnest([target.idx, source.idx]) AS other_idx
FROM (SELECT match_id, idx, unnest(related_events) AS event_id FROM stored_events) AS source
JOIN stored_events AS target USING (match_id, event_id)
