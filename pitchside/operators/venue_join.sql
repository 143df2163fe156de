-- Home totals beside away totals.
SELECT league, season, team, home_played, away_played, home_points, away_points FROM paired
