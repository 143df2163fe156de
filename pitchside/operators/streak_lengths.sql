-- Current runs, counted back over the latest fifteen matches.
SELECT league, season, team, win_streak, loss_streak, draw_streak FROM streaks
