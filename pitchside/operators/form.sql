-- Latest-first order per team, the record over the latest ten and the current streak
-- (a running count of breaks from the latest outcome, over the latest fifteen).
, latest AS (
    SELECT *, row_number() OVER (PARTITION BY league, season, team
                                 ORDER BY match_date DESC, match_id DESC, venue DESC) AS rn
    FROM tm
),
recent AS (
    SELECT league, season, team,
           count(*) FILTER (WHERE rn <= 10 AND outcome = 'W')::BIGINT AS recent_wins,
           count(*) FILTER (WHERE rn <= 10 AND outcome = 'L')::BIGINT AS recent_losses,
           count(*) FILTER (WHERE rn <= 10 AND outcome = 'D')::BIGINT AS recent_draws,
           max(CASE WHEN rn = 1 THEN outcome END) AS latest_outcome
    FROM latest GROUP BY league, season, team
),
breaks AS (
    SELECT l.league, l.season, l.team, l.rn,
           sum(CASE WHEN l.outcome IS NOT DISTINCT FROM r.latest_outcome THEN 0 ELSE 1 END)
               OVER (PARTITION BY l.league, l.season, l.team ORDER BY l.rn ROWS UNBOUNDED PRECEDING) AS broken,
           r.latest_outcome
    FROM latest l
    JOIN recent r ON l.league = r.league AND l.season = r.season AND l.team IS NOT DISTINCT FROM r.team
    WHERE l.rn <= 15
),
streaks AS (
    SELECT league, season, team,
           CASE WHEN max(latest_outcome) = 'W' THEN count(*) FILTER (WHERE broken = 0) ELSE 0 END::BIGINT AS win_streak,
           CASE WHEN max(latest_outcome) = 'L' THEN count(*) FILTER (WHERE broken = 0) ELSE 0 END::BIGINT AS loss_streak,
           CASE WHEN max(latest_outcome) = 'D' THEN count(*) FILTER (WHERE broken = 0) ELSE 0 END::BIGINT AS draw_streak
    FROM breaks GROUP BY league, season, team
)
