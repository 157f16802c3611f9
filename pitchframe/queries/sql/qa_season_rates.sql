WITH names AS (
    -- include shared/check_names
), failing AS (
    -- include shared/failures
), cells AS (
    SELECT
        competition_id, season_id, check_name,
        (SELECT count(*) FROM stored_events AS e WHERE e.match_id = m.match_id) AS size,
        (SELECT count(*) FROM failing AS f WHERE f.match_id = m.match_id AND f.check_name = names.check_name) AS n
    FROM stored_matches AS m, names
)
SELECT
    competition_id, season_id, check_name, count(*) AS matches, sum(size)::BIGINT AS n_events,
    sum(n)::BIGINT AS failures, count(*) FILTER (n > 0) AS failing_matches,
    1000 * sum(n) / nullif(sum(size), 0) AS per_1000_events
FROM cells
GROUP BY ALL
