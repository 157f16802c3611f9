SELECT team, count(*) AS matches
FROM (
    -- include shared/sides
)
GROUP BY team
