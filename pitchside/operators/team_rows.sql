-- Two rows per dated match, one per side, with outcome and points from that side's view.
WITH side_rows AS (
    SELECT league, season, home_team AS team, match_id, match_date, 'H' AS venue,
           CASE result WHEN 'H' THEN 'W' WHEN 'D' THEN 'D' WHEN 'A' THEN 'L' END AS outcome,
           home_goals AS goals_for, away_goals AS goals_against, result
    FROM results WHERE match_date IS NOT NULL
    UNION ALL
    SELECT league, season, away_team AS team, match_id, match_date, 'A' AS venue,
           CASE result WHEN 'A' THEN 'W' WHEN 'D' THEN 'D' WHEN 'H' THEN 'L' END AS outcome,
           away_goals AS goals_for, home_goals AS goals_against, result
    FROM results WHERE match_date IS NOT NULL
),
tm AS (
    SELECT *, CASE outcome WHEN 'W' THEN 3 WHEN 'D' THEN 1 WHEN 'L' THEN 0 END AS points
    FROM side_rows
)
