SELECT *
FROM (SELECT match_id, idx, event_type, unnest(related_events) AS related_id FROM stored_events) AS link
WHERE NOT EXISTS (
    FROM stored_events AS target WHERE target.match_id = link.match_id AND target.event_id = link.related_id
)
