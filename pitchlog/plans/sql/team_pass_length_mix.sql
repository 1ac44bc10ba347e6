-- Per season and team: passes by PassLength qualifier and the long share.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
),
p AS (
    SELECT CASE WHEN month(match_date) >= 7 THEN year(match_date) ELSE year(match_date) - 1 END AS y, team_id,
           CASE WHEN json_valid(qualifiers) THEN json_extract_string(qualifiers, '$.PassLength') END AS len
    FROM d WHERE event_type = 'Pass' AND team_id IS NOT NULL AND match_date IS NOT NULL
)
SELECT CAST(y AS VARCHAR) || '/' || CAST(y + 1 AS VARCHAR) AS season, team_id, count(*) AS n_passes,
    count(*) FILTER (WHERE len = 'Short') AS n_short, count(*) FILTER (WHERE len = 'Long') AS n_long,
    count(*) - count(*) FILTER (WHERE len = 'Short') - count(*) FILTER (WHERE len = 'Long') AS n_other,
    count(*) FILTER (WHERE len = 'Long') / count(*) AS long_share
FROM p GROUP BY y, team_id
