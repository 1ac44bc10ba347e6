-- Ten most recent (match, date) groups with the smallest and largest team name.
SELECT match_id, match_date, min(team_name) AS squadra_casa, max(team_name) AS squadra_trasferta
FROM match_events
GROUP BY match_id, match_date
ORDER BY match_date DESC NULLS FIRST, match_id
LIMIT 10
