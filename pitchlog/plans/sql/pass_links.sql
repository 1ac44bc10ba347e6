-- Passer to receiver counts per match and team.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
),
n AS (
    SELECT *, lead(team_id) OVER w AS next_team, lead(player_id) OVER w AS next_player
    FROM d WINDOW w AS (PARTITION BY match_id ORDER BY id)
)
SELECT match_id, team_id, CAST(player_id AS BIGINT) AS passer_id, CAST(next_player AS BIGINT) AS receiver_id,
    count(*) AS n_passes
FROM n
WHERE event_type = 'Pass' AND outcome = 'Successful' AND player_id IS NOT NULL
  AND next_team = team_id AND next_player IS NOT NULL AND next_player <> player_id
GROUP BY match_id, team_id, player_id, next_player
