-- Matches on or before 30 June 2000.
SELECT * FROM results WHERE match_date <= DATE '2000-06-30'
