-- Points of both sides from the result code alone.
SELECT match_id, league, season, match_date, home_team, away_team, result,
       CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END::INTEGER AS home_points,
       CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 END::INTEGER AS away_points
FROM results
