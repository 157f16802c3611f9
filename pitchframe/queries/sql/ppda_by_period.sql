SELECT *, round(100 * nullif(opp_passes, 0) / nullif(def_actions, 0)) / 100 AS ppda
FROM (
    -- include shared/period_pressing
)
