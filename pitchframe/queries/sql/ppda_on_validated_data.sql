WITH all_matches AS (
    -- include team_ppda
), scorecard AS (
    -- include qa_match_scorecard
), side_counts AS (
    -- include shared/side_pressing
), validated AS (
    SELECT team, count(*) AS n, sum(opp_passes)::BIGINT AS passes, sum(def_actions)::BIGINT AS actions
    FROM side_counts
    WHERE match_id IN (SELECT match_id FROM scorecard WHERE passed)
    GROUP BY team
)
SELECT
    team, matches AS matches_all, opp_passes AS opp_passes_all, def_actions AS def_actions_all, ppda AS ppda_all,
    coalesce(n, 0) AS matches_validated,
    coalesce(passes, 0) AS opp_passes_validated,
    coalesce(actions, 0) AS def_actions_validated,
    round(100 * nullif(passes, 0) / nullif(actions, 0)) / 100 AS ppda_validated,
    round(ppda_validated - ppda_all, 2) AS ppda_shift
FROM all_matches LEFT JOIN validated USING (team)
