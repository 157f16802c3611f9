SELECT *
FROM (
    -- include shared/team_pressing
)
WHERE ppda IS NOT NULL
ORDER BY ppda, team
