WITH observations AS (
    SELECT competition_id, sum(opp_passes) / sum(def_actions) AS ppda, avg(points) AS result
    FROM (
        -- include shared/side_pressing
    )
    GROUP BY competition_id, season_id, team_id
    HAVING sum(opp_passes) > 0 AND sum(def_actions) > 0
)
SELECT
    competition_id, count(*) AS team_seasons, avg(ppda) AS mean_ppda, avg(result) AS mean_points,
    if(count(*) >= 3 AND count(DISTINCT ppda) > 1 AND count(DISTINCT result) > 1, corr(ppda, result), NULL)
        AS correlation
FROM observations
GROUP BY competition_id
