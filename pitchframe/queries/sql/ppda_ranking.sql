WITH teams AS (
    SELECT
        competition_id, season_id, team,
        sum(s.opp_passes)::BIGINT AS opp_passes, sum(s.def_actions)::BIGINT AS def_actions,
        round(100 * nullif(sum(s.opp_passes), 0) / nullif(sum(s.def_actions), 0)) / 100 AS ppda
    FROM (
        -- include shared/side_pressing
    ) AS s
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (season ORDER BY ppda) AS ppda_rank,
    count(*) OVER season AS teams,
    rank() OVER (season ORDER BY ppda) <= 5 AS most_intense,
    rank() OVER (season ORDER BY ppda DESC) <= 5 AS least_intense
FROM teams
WHERE ppda IS NOT NULL
WINDOW season AS (PARTITION BY competition_id, season_id)
