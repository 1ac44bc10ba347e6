-- Pass completion per player.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
)
SELECT CAST(player_id AS BIGINT) AS player_id, count(*) AS n_passes,
    count(*) FILTER (WHERE outcome = 'Successful') AS n_successful,
    count(*) FILTER (WHERE outcome = 'Successful') / count(*) AS accuracy
FROM d WHERE player_id IS NOT NULL AND event_type = 'Pass' GROUP BY player_id
