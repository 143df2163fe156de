-- Six win, draw and loss flags.
SELECT match_id, league, season, result,
       (result = 'H')::INTEGER AS home_win, (result = 'D')::INTEGER AS home_draw, (result = 'A')::INTEGER AS home_loss,
       (result = 'A')::INTEGER AS away_win, (result = 'D')::INTEGER AS away_draw, (result = 'H')::INTEGER AS away_loss
FROM results
