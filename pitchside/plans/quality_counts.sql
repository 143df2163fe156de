-- Dirty rows per competition by kind.
SELECT league, season, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE match_date IS NULL)::BIGINT AS null_dates,
       count(*) FILTER (WHERE result IS NULL)::BIGINT AS null_results,
       count(*) FILTER (WHERE result IS NOT NULL AND result NOT IN ('H', 'D', 'A'))::BIGINT AS unknown_results,
       count(*) FILTER (WHERE home_goals IS NULL OR away_goals IS NULL)::BIGINT AS null_goals,
       count(*) FILTER (WHERE result IN ('H', 'D', 'A') AND home_goals IS NOT NULL AND away_goals IS NOT NULL
           AND result <> CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals = away_goals THEN 'D' ELSE 'A' END)::BIGINT AS score_conflicts,
       (count(*) - count(DISTINCT match_id))::BIGINT AS repeated_rows
FROM results GROUP BY league, season
