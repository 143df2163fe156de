-- Wins, losses and draws of teams that played at both venues.
SELECT league, season, team, wins, losses, draws FROM paired
