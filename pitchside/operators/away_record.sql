-- Away wins, losses and draws per team.
SELECT league, season, team, wins, losses, draws FROM venue_totals WHERE venue = 'A'
