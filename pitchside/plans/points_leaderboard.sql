-- Teams by total points, highest first.
SELECT league, season, team, points,
       row_number() OVER (PARTITION BY league, season ORDER BY points DESC NULLS LAST, team ASC NULLS LAST)::BIGINT AS rank
FROM paired
