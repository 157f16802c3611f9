SELECT
    match_id, competition_id, season_id, match_date,
    unnest(['home', 'away']) AS side,
    unnest([home_team_id, away_team_id]) AS team_id,
    unnest([home_team, away_team]) AS team,
    unnest([away_team_id, home_team_id]) AS opp_id,
    unnest([home_score, away_score]) AS goals_for,
    unnest([away_score, home_score]) AS goals_against
FROM stored_matches
