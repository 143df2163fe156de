-- Teams by goals scored, highest first.
SELECT league, season, team, goals_for,
       row_number() OVER (PARTITION BY league, season ORDER BY goals_for DESC NULLS LAST, team ASC NULLS LAST)::BIGINT AS rank
FROM paired
