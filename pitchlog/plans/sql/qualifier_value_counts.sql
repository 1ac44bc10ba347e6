-- How often each qualifier name takes each value.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
),
k AS (SELECT qualifiers, unnest(CASE WHEN json_valid(qualifiers) AND json_type(qualifiers) = 'OBJECT' THEN json_keys(qualifiers) END) AS name FROM d)
SELECT name, json_extract_string(qualifiers, '$."' || name || '"') AS value, count(*) AS n_events
FROM k GROUP BY name, value
