-- Teams each player played for, with first and last match dates.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
)
SELECT CAST(player_id AS BIGINT) AS player_id, team_id, count(DISTINCT match_id) AS n_matches,
    min(match_date) AS first_date, max(match_date) AS last_date
FROM d WHERE player_id IS NOT NULL AND team_id IS NOT NULL GROUP BY player_id, team_id
