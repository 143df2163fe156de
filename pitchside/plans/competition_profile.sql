-- One profile row per competition over its dated rows.
WITH names AS (
    SELECT league, season, home_team AS name FROM results WHERE match_date IS NOT NULL
    UNION ALL SELECT league, season, away_team FROM results WHERE match_date IS NOT NULL
), teams AS (SELECT league, season, count(DISTINCT name)::BIGINT AS teams FROM names GROUP BY league, season)
SELECT r.league, r.season,
       count(*) FILTER (WHERE match_date IS NOT NULL)::BIGINT AS matches,
       coalesce(max(t.teams), 0)::BIGINT AS teams,
       count(*) FILTER (WHERE match_date IS NOT NULL AND result = 'H')::BIGINT AS home_wins,
       count(*) FILTER (WHERE match_date IS NOT NULL AND result = 'D')::BIGINT AS draws,
       count(*) FILTER (WHERE match_date IS NOT NULL AND result = 'A')::BIGINT AS away_wins,
       count(*) FILTER (WHERE match_date IS NOT NULL AND (result IS NULL OR result NOT IN ('H', 'D', 'A')))::BIGINT AS other_results,
       coalesce(sum(home_goals + away_goals) FILTER (WHERE match_date IS NOT NULL), 0)::BIGINT AS goals,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM results r LEFT JOIN teams t ON r.league = t.league AND r.season = t.season
GROUP BY r.league, r.season
