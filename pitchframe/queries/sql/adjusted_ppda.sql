WITH sides AS (
    -- include shared/side_pressing
), rated AS (
    SELECT
        match_id, side, team_id, opp_id, opp_passes, def_actions,
        nullif(opp_passes, 0) / nullif(def_actions, 0) AS ppda,
        (
            SELECT nullif(sum(other.opp_passes), 0) / nullif(sum(other.def_actions), 0)
            FROM sides AS other
            WHERE other.opp_id = sides.opp_id AND other.match_id <> sides.match_id
        ) AS baseline
    FROM sides
)
SELECT *, ppda / baseline AS ratio FROM rated
