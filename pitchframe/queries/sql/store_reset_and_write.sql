SELECT
    match_id, home_team, away_team, count(event_id) AS n_events,
    (SELECT count(*) FROM stored_lineups AS l WHERE l.match_id = m.match_id) AS n_players,
    coalesce(sum(len(related_events)), 0)::BIGINT AS n_links,
    coalesce(sum(shot_xg), 0)::DOUBLE AS total_xg
FROM stored_matches AS m LEFT JOIN stored_events USING (match_id)
GROUP BY m.match_id, home_team, away_team
