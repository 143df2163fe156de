-- Unrounded points and goals per match.
SELECT league, season, team, played, points, goals_for, goals_against,
       points / played AS points_per_match, goals_for / played AS goals_for_per_match,
       goals_against / played AS goals_against_per_match
FROM paired
