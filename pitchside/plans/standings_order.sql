-- Position by the tie-break ladder on unrounded values.
SELECT league, season, team,
       row_number() OVER (PARTITION BY league, season ORDER BY points / played DESC NULLS LAST, points DESC NULLS LAST,
           goals_for / played DESC NULLS LAST, goals_against / played ASC NULLS LAST, goals_for DESC NULLS LAST,
           team ASC NULLS LAST)::BIGINT AS position,
       points / played AS points_per_match, points, goals_for / played AS goals_for_per_match,
       goals_against / played AS goals_against_per_match, goals_for
FROM paired
