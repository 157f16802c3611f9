SELECT team, opp_passes AS n
FROM (
    -- include shared/team_pressing
)
WHERE opp_passes > 0
