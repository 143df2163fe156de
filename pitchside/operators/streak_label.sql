-- Current run as text.
SELECT league, season, team,
       CASE WHEN win_streak > 0 THEN 'W' || win_streak WHEN loss_streak > 0 THEN 'L' || loss_streak
            WHEN draw_streak > 0 THEN 'T' || draw_streak ELSE 'No Streak0' END AS streak
FROM streaks
