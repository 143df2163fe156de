-- Matches whose result code disagrees with the score.
SELECT DISTINCT match_id, league, season, match_date, home_team, away_team, home_goals, away_goals, result,
       CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals = away_goals THEN 'D' ELSE 'A' END AS score_result
FROM results
WHERE result IN ('H', 'D', 'A') AND home_goals IS NOT NULL AND away_goals IS NOT NULL
  AND result <> CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals = away_goals THEN 'D' ELSE 'A' END
