SELECT
    CASE grouping(competition_id, season_id) WHEN 0 THEN 'season' WHEN 1 THEN 'competition' ELSE 'all' END AS scope,
    competition_id, season_id, count(*) AS shots, count(*) FILTER (goal) AS goals,
    coalesce(sum(shot_xg), 0)::DOUBLE AS provider_xg,
    coalesce(sum(goal::INT - shot_xg), 0)::DOUBLE AS difference
FROM (
    -- include shared/shots
) JOIN stored_matches USING (match_id)
GROUP BY ROLLUP (competition_id, season_id)
