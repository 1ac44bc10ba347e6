-- Per match and team: events, passes, successful passes, shots, goals.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
)
SELECT match_id, team_id, max(team_name) AS team_name, count(*) AS n_events,
    count(*) FILTER (WHERE event_type = 'Pass') AS n_passes,
    count(*) FILTER (WHERE event_type = 'Pass' AND outcome = 'Successful') AS n_passes_ok,
    count(*) FILTER (WHERE event_type IN ('MissedShots', 'ShotOnPost', 'SavedShot', 'Goal')) AS n_shots,
    count(*) FILTER (WHERE event_type = 'Goal') AS n_goals
FROM d WHERE team_id IS NOT NULL GROUP BY match_id, team_id
