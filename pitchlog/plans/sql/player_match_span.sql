-- Per player and match: events and first and last minute.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
)
SELECT match_id, CAST(player_id AS BIGINT) AS player_id, count(*) AS n_events,
    min(minuto) AS first_minute, max(minuto) AS last_minute
FROM d WHERE player_id IS NOT NULL GROUP BY match_id, player_id
