-- Teams in more than one distinct match on a date.
SELECT league, season, team, match_date, count(DISTINCT match_id)::BIGINT AS matches, count(*)::BIGINT AS rows
FROM tm GROUP BY league, season, team, match_date HAVING count(DISTINCT match_id) > 1
