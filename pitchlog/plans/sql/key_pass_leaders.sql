-- Key passes and assists per player.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
),
k AS (SELECT player_id, CASE WHEN json_valid(qualifiers) AND json_type(qualifiers) = 'OBJECT' THEN json_keys(qualifiers) END AS ks FROM d WHERE event_type = 'Pass' AND player_id IS NOT NULL)
SELECT CAST(player_id AS BIGINT) AS player_id,
    count(*) FILTER (WHERE coalesce(list_contains(ks, 'KeyPass'), false)) AS key_passes,
    count(*) FILTER (WHERE coalesce(list_contains(ks, 'Assist'), false)) AS assists
FROM k GROUP BY player_id HAVING key_passes > 0 OR assists > 0
