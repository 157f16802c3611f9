SELECT *, [0, 1, 3][sign(goals_for::INT - goals_against) + 2] AS points
FROM (
    -- include shared/sides
)
