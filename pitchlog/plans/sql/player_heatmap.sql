-- Each player's distinct events per 10 x 10 start-position cell, with the cell's share of the player's events.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
),
c AS (
    SELECT CAST(player_id AS BIGINT) AS player_id,
           CAST(least(greatest(floor(start_x / 10), 0), 9) AS INTEGER) AS cell_x,
           CAST(least(greatest(floor(start_y / 10), 0), 9) AS INTEGER) AS cell_y,
           count(*) AS n_events
    FROM d WHERE player_id IS NOT NULL AND start_x IS NOT NULL AND start_y IS NOT NULL
    GROUP BY ALL
)
SELECT player_id, cell_x, cell_y, n_events, n_events / sum(n_events) OVER (PARTITION BY player_id) AS share FROM c
