SELECT
    competition_id, season_id, event_type, player_id, count(*) AS failures, count(DISTINCT match_id) AS matches,
    count(*) FILTER (ts_ms < 1000) AS resets,
    count(*) FILTER (ts_ms < 1000 AND next_type = 'Half End') AS at_whistle
FROM (
    -- include shared/timeline
) JOIN stored_matches USING (match_id)
WHERE drop_ms > 1000
GROUP BY ALL
