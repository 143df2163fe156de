-- Pairings stored more than once.
SELECT league, season, home_team, away_team, count(*)::BIGINT AS rows, count(DISTINCT match_id)::BIGINT AS distinct_ids,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM results WHERE home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY league, season, home_team, away_team HAVING count(*) > 1
