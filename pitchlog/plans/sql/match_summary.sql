-- One line per stored match.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
)
SELECT match_id, max(match_date) AS match_date, count(*) AS n_events, count(DISTINCT player_id) AS n_players,
    count(DISTINCT CASE WHEN team_name IS NOT NULL THEN team_id END) AS n_named_teams,
    max(minuto) AS last_minute, max(copies) AS copies
FROM d GROUP BY match_id
