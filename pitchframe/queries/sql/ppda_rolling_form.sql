WITH form AS (
    SELECT
        match_id, side, team_id, match_date,
        count(*) OVER recent AS matches,
        (sum(s.opp_passes) OVER recent)::BIGINT AS opp_passes,
        (sum(s.def_actions) OVER recent)::BIGINT AS def_actions
    FROM (
        -- include shared/side_pressing
    ) AS s
    WINDOW recent AS (PARTITION BY team_id ORDER BY match_date, match_id, side = 'away' ROWS 4 PRECEDING)
)
SELECT *, round(100 * nullif(opp_passes, 0) / nullif(def_actions, 0)) / 100 AS ppda FROM form
