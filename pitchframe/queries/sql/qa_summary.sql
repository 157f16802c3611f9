WITH names AS (
    -- include shared/check_names
), failing AS (
    -- include shared/failures
)
SELECT check_name, count(match_id) AS failures
FROM names LEFT JOIN failing USING (check_name)
GROUP BY check_name
ORDER BY check_name
