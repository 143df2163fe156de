-- Per venue and team: matches, record (null when a result is missing), points and goals
-- (null when any value is missing).
, venue_totals AS (
    SELECT league, season, team, venue,
           count(*)::BIGINT AS played,
           CASE WHEN count(*) FILTER (WHERE result IS NULL) = 0 THEN count(*) FILTER (WHERE outcome = 'W') END::BIGINT AS wins,
           CASE WHEN count(*) FILTER (WHERE result IS NULL) = 0 THEN count(*) FILTER (WHERE outcome = 'L') END::BIGINT AS losses,
           CASE WHEN count(*) FILTER (WHERE result IS NULL) = 0 THEN count(*) FILTER (WHERE outcome = 'D') END::BIGINT AS draws,
           CASE WHEN count(*) FILTER (WHERE points IS NULL) = 0 THEN sum(points) END::BIGINT AS points,
           CASE WHEN count(*) FILTER (WHERE goals_for IS NULL) = 0 THEN sum(goals_for) END::BIGINT AS goals_for,
           CASE WHEN count(*) FILTER (WHERE goals_against IS NULL) = 0 THEN sum(goals_against) END::BIGINT AS goals_against
    FROM tm GROUP BY league, season, team, venue
),
paired AS (
    SELECT h.league, h.season, h.team,
           h.played AS home_played, a.played AS away_played, h.played + a.played AS played,
           h.wins AS home_wins, h.losses AS home_losses, h.draws AS home_draws,
           a.wins AS away_wins, a.losses AS away_losses, a.draws AS away_draws,
           h.wins + a.wins AS wins, h.losses + a.losses AS losses, h.draws + a.draws AS draws,
           h.points AS home_points, a.points AS away_points, h.points + a.points AS points,
           h.goals_for AS home_goals_for, h.goals_against AS home_goals_against,
           a.goals_for AS away_goals_for, a.goals_against AS away_goals_against,
           h.goals_for + a.goals_for AS goals_for, h.goals_against + a.goals_against AS goals_against
    FROM venue_totals h
    JOIN venue_totals a
      ON h.league = a.league AND h.season = a.season AND h.team IS NOT DISTINCT FROM a.team
     AND h.venue = 'H' AND a.venue = 'A'
)
