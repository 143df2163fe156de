-- The ranked, formatted table from paired venue totals, recent record and streaks.
, joined AS (
    SELECT p.*, r.recent_wins, r.recent_losses, r.recent_draws, s.win_streak, s.loss_streak, s.draw_streak,
           p.points / p.played AS points_per_match,
           p.points / 3 * p.played AS points_pct,
           p.goals_for / p.played AS goals_for_per_match,
           p.goals_against / p.played AS goals_against_per_match
    FROM paired p
    JOIN recent r ON p.league = r.league AND p.season = r.season AND p.team IS NOT DISTINCT FROM r.team
    JOIN streaks s ON p.league = s.league AND p.season = s.season AND p.team IS NOT DISTINCT FROM s.team
)
SELECT league, season,
       row_number() OVER (PARTITION BY league, season ORDER BY
           points_per_match DESC NULLS LAST, points DESC NULLS LAST, goals_for_per_match DESC NULLS LAST,
           goals_against_per_match ASC NULLS LAST, goals_for DESC NULLS LAST, team ASC NULLS LAST)::BIGINT AS position,
       team,
       coalesce(wins::VARCHAR, 'NA') || '-' || coalesce(losses::VARCHAR, 'NA') || '-' || coalesce(draws::VARCHAR, 'NA') AS record,
       coalesce(home_wins::VARCHAR, 'NA') || '-' || coalesce(home_losses::VARCHAR, 'NA') || '-' || coalesce(home_draws::VARCHAR, 'NA') AS home_record,
       coalesce(away_wins::VARCHAR, 'NA') || '-' || coalesce(away_losses::VARCHAR, 'NA') || '-' || coalesce(away_draws::VARCHAR, 'NA') AS away_record,
       played, points,
       round_even(points_per_match, 3) AS points_per_match,
       round_even(points_pct, 3) AS points_pct,
       goals_for,
       round_even(goals_for_per_match, 3) AS goals_for_per_match,
       goals_against,
       round_even(goals_against_per_match, 3) AS goals_against_per_match,
       recent_wins || '-' || recent_losses || '-' || recent_draws AS recent_record,
       CASE WHEN win_streak > 0 THEN 'W' || win_streak
            WHEN loss_streak > 0 THEN 'L' || loss_streak
            WHEN draw_streak > 0 THEN 'T' || draw_streak
            ELSE 'No Streak0' END AS streak
FROM joined
