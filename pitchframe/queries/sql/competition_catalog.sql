SELECT DISTINCT competition_name || ' | ' || season_name AS label
FROM competitions
WHERE label IS NOT NULL
ORDER BY label
