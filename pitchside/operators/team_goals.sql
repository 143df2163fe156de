-- Goals by venue and overall of teams that played at both venues.
SELECT league, season, team, home_goals_for, home_goals_against, away_goals_for, away_goals_against, goals_for, goals_against FROM paired
