-- How often one event type directly follows another within a match.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
),
n AS (
    SELECT event_type, lead(event_type) OVER (PARTITION BY match_id ORDER BY id) AS next_event_type
    FROM d WHERE event_type IS NOT NULL
)
SELECT event_type, next_event_type, count(*) AS n FROM n WHERE next_event_type IS NOT NULL
GROUP BY event_type, next_event_type
