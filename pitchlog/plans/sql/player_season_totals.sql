-- Per player and season: matches, events, passes, shots, goals.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
),
s AS (
    SELECT *, CASE WHEN month(match_date) >= 7 THEN year(match_date) ELSE year(match_date) - 1 END AS y
    FROM d WHERE player_id IS NOT NULL AND match_date IS NOT NULL
)
SELECT CAST(player_id AS BIGINT) AS player_id, CAST(y AS VARCHAR) || '/' || CAST(y + 1 AS VARCHAR) AS season,
    count(DISTINCT match_id) AS n_matches, count(*) AS n_events,
    count(*) FILTER (WHERE event_type = 'Pass') AS n_passes,
    count(*) FILTER (WHERE event_type IN ('MissedShots', 'ShotOnPost', 'SavedShot', 'Goal')) AS n_shots,
    count(*) FILTER (WHERE event_type = 'Goal') AS n_goals
FROM s GROUP BY player_id, y
