-- Shots, goals and conversion per 10 x 10 pitch cell.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
),
s AS (
    SELECT CAST(least(greatest(floor(start_x / 10), 0), 9) AS INTEGER) AS cell_x,
           CAST(least(greatest(floor(start_y / 10), 0), 9) AS INTEGER) AS cell_y, event_type
    FROM d WHERE event_type IN ('MissedShots', 'ShotOnPost', 'SavedShot', 'Goal')
      AND start_x IS NOT NULL AND start_y IS NOT NULL
)
SELECT cell_x, cell_y, count(*) AS n_shots, count(*) FILTER (WHERE event_type = 'Goal') AS n_goals,
    count(*) FILTER (WHERE event_type = 'Goal') / count(*) AS conversion
FROM s GROUP BY cell_x, cell_y
