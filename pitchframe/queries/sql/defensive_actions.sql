SELECT team, def_actions AS n
FROM (
    -- include shared/team_pressing
)
WHERE def_actions > 0
