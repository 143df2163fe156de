-- Home, away and total points of teams that played at both venues.
SELECT league, season, team, home_points, away_points, points FROM paired
