WITH sides AS (
    -- include team_matches
), periods AS (
    -- include shared/period_pressing
)
SELECT sides.*, coalesce(sum(opp_passes), 0)::BIGINT AS opp_passes, coalesce(sum(def_actions), 0)::BIGINT AS def_actions
FROM sides LEFT JOIN periods USING (match_id, side)
GROUP BY ALL
