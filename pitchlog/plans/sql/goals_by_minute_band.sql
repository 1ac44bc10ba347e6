-- Goals and own goals per fifteen-minute band.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
)
SELECT CAST(least(floor(minuto / 15), 6) AS INTEGER) AS band, count(*) AS n_goals,
    count(*) FILTER (WHERE coalesce(list_contains(CASE WHEN json_valid(qualifiers) AND json_type(qualifiers) = 'OBJECT' THEN json_keys(qualifiers) END, 'OwnGoal'), false)) AS n_own_goals
FROM d WHERE event_type = 'Goal' AND minuto IS NOT NULL GROUP BY band
