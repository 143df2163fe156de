-- Matches by venue and overall of teams that played at both venues.
SELECT league, season, team, home_played, away_played, played FROM paired
