-- Per event type and code: events, successful events, matches.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
)
SELECT event_type, event_value, count(*) AS n_events,
    count(*) FILTER (WHERE outcome = 'Successful') AS n_successful, count(DISTINCT match_id) AS n_matches
FROM d GROUP BY event_type, event_value
