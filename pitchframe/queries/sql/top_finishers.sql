WITH players AS (
    SELECT player_name, count(*) AS shots, count(*) FILTER (goal) AS goals, sum(shot_xg) AS xg
    FROM (
        -- include shared/shots
    )
    GROUP BY player_name
)
SELECT
    (row_number() OVER (ORDER BY goals - xg DESC, player_name))::INT AS place,
    player_name, shots, goals, xg::DOUBLE AS provider_xg, (goals - xg)::DOUBLE AS goals_minus_xg
FROM players
WHERE shots >= 5
QUALIFY place <= 8
