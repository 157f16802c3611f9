WITH chances AS (
    SELECT player_id, goal, least(greatest(shot_xg, 0), 1) AS p
    FROM (
        -- include shared/shots
    )
)
SELECT
    player_id, count(*) AS shots, count(*) FILTER (goal) AS goals, sum(p)::DOUBLE AS expected_goals,
    sqrt(sum(p * (1 - p))) AS spread, (goals - sum(p)) / nullif(spread, 0) AS z_score
FROM chances
GROUP BY player_id
HAVING count(*) >= 5
