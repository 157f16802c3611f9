SELECT team, opp_passes, def_actions, ppda
FROM (
    -- include shared/team_pressing
)
WHERE opp_passes > 0 OR def_actions > 0
