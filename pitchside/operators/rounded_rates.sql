-- The four measures rounded half to even.
SELECT league, season, team, round_even(points / played, 3) AS points_per_match,
       round_even(points / 3 * played, 3) AS points_pct, round_even(goals_for / played, 3) AS goals_for_per_match,
       round_even(goals_against / played, 3) AS goals_against_per_match
FROM paired
