-- Matches whose rows were loaded more than once.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
)
SELECT match_id, sum(copies) AS n_rows, count(*) AS n_distinct, max(copies) AS copies
FROM d GROUP BY match_id HAVING max(copies) > 1
