WITH shots AS (
    SELECT competition_id, goal, shot_xg, least(greatest(shot_xg::DOUBLE, 2 ** -52), 1 - 2 ** -52) AS clipped
    FROM (
        -- include shared/shots
    ) JOIN stored_matches USING (match_id)
), ordering AS (
    SELECT competition_id, avg((sign(hit.shot_xg - miss.shot_xg) + 1) / 2) AS auc
    FROM shots AS hit JOIN shots AS miss USING (competition_id)
    WHERE hit.goal AND NOT miss.goal
    GROUP BY competition_id
)
SELECT
    competition_id, count(*) AS shots, count(*) FILTER (goal) AS goals, sum(shot_xg)::DOUBLE AS total_xg,
    avg(-ln(if(goal, clipped, 1 - clipped))) AS log_loss,
    avg((shot_xg - goal::INT) ** 2) AS brier,
    any_value(ordering.auc) AS auc
FROM shots LEFT JOIN ordering USING (competition_id)
GROUP BY competition_id
