-- Wins, losses and draws per team, date and venue.
SELECT league, season, team, match_date, venue,
       CASE WHEN count(*) FILTER (WHERE result IS NULL) = 0 THEN count(*) FILTER (WHERE outcome = 'W') END::BIGINT AS wins,
       CASE WHEN count(*) FILTER (WHERE result IS NULL) = 0 THEN count(*) FILTER (WHERE outcome = 'L') END::BIGINT AS losses,
       CASE WHEN count(*) FILTER (WHERE result IS NULL) = 0 THEN count(*) FILTER (WHERE outcome = 'D') END::BIGINT AS draws
FROM tm GROUP BY league, season, team, match_date, venue
