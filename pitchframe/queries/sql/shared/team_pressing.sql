SELECT
    team, count(*) AS matches, sum(s.opp_passes)::BIGINT AS opp_passes, sum(s.def_actions)::BIGINT AS def_actions,
    round(100 * nullif(sum(s.opp_passes), 0) / nullif(sum(s.def_actions), 0)) / 100 AS ppda
FROM (
    -- include shared/side_pressing
) AS s
GROUP BY team
