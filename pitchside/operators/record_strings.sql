-- Records as wins-losses-draws text.
SELECT p.league, p.season, p.team,
       coalesce(wins::VARCHAR, 'NA') || '-' || coalesce(losses::VARCHAR, 'NA') || '-' || coalesce(draws::VARCHAR, 'NA') AS record,
       coalesce(home_wins::VARCHAR, 'NA') || '-' || coalesce(home_losses::VARCHAR, 'NA') || '-' || coalesce(home_draws::VARCHAR, 'NA') AS home_record,
       coalesce(away_wins::VARCHAR, 'NA') || '-' || coalesce(away_losses::VARCHAR, 'NA') || '-' || coalesce(away_draws::VARCHAR, 'NA') AS away_record,
       recent_wins || '-' || recent_losses || '-' || recent_draws AS recent_record
FROM paired p JOIN recent r ON p.league = r.league AND p.season = r.season AND p.team IS NOT DISTINCT FROM r.team
