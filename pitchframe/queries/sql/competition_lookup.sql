SELECT
    competition_name, season_name, competition_name || ' | ' || season_name AS label, competition_id, season_id,
    count(*) OVER same_names AS n_entries
FROM competitions
WHERE competition_name IS NOT NULL AND season_name IS NOT NULL
WINDOW same_names AS (PARTITION BY competition_name, season_name)
QUALIFY entry_no = min(entry_no) OVER same_names
ORDER BY label
