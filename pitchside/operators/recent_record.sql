-- Record over each team's latest ten matches.
SELECT league, season, team, recent_wins AS wins, recent_losses AS losses, recent_draws AS draws,
       recent_wins || '-' || recent_losses || '-' || recent_draws AS recent_record
FROM recent
