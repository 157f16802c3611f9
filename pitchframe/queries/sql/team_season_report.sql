WITH sides AS (
    -- include shared/side_pressing
), shooting AS (
    SELECT match_id, team_id, count(*) AS shots, sum(shot_xg) AS xg
    FROM (
        -- include shared/shots
    )
    GROUP BY ALL
)
SELECT
    competition_id, season_id, sides.team_id, count(*) AS matches,
    sum(sides.points)::BIGINT AS points,
    sum(sides.goals_for)::BIGINT AS goals_for,
    sum(sides.goals_against)::BIGINT AS goals_against,
    round(100 * nullif(sum(opp_passes), 0) / nullif(sum(def_actions), 0)) / 100 AS ppda,
    coalesce(sum(own.shots), 0)::BIGINT AS shots_for,
    coalesce(sum(opposing.shots), 0)::BIGINT AS shots_against,
    coalesce(sum(own.xg), 0)::DOUBLE AS xg_for,
    coalesce(sum(opposing.xg), 0)::DOUBLE AS xg_against
FROM sides
LEFT JOIN shooting AS own ON (own.match_id, own.team_id) = (sides.match_id, sides.team_id)
LEFT JOIN shooting AS opposing ON (opposing.match_id, opposing.team_id) = (sides.match_id, sides.opp_id)
GROUP BY ALL
