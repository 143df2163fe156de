, sides AS (
    SELECT *, CASE WHEN team IS NOT NULL THEN {'league': league, 'team': team} END AS club FROM tm
)
-- Results and goals at every level of league, season and venue.
SELECT league, season, venue, count(*)::BIGINT AS played, count(DISTINCT club)::BIGINT AS teams,
       count(*) FILTER (outcome = 'W')::BIGINT AS wins, count(*) FILTER (outcome = 'D')::BIGINT AS draws,
       count(*) FILTER (outcome = 'L')::BIGINT AS losses,
       coalesce(sum(goals_for), 0)::BIGINT AS goals_for, coalesce(sum(goals_against), 0)::BIGINT AS goals_against
FROM sides GROUP BY CUBE (league, season, venue)
