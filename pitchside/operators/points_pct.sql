-- The classic points percentage beside the true share.
SELECT league, season, team, played, points, points / 3 * played AS points_pct, points / (3 * played) AS points_share FROM paired
