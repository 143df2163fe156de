-- Matches of season 1999/00 with its path code.
SELECT *, '9900' AS season_code FROM results WHERE season = '1999/00'
