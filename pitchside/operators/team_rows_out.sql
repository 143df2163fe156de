-- The team-match rows.
SELECT league, season, team, match_id, match_date, venue, outcome, points::INTEGER AS points, goals_for, goals_against, result FROM tm
