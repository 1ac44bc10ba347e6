-- Successful short passes of the team with the most stored rows.
WITH team AS (
    SELECT team_name FROM match_events WHERE team_name IS NOT NULL
    GROUP BY team_name ORDER BY count(*) DESC, team_name LIMIT 1
)
SELECT player_name, minuto FROM match_events
WHERE event_type = 'Pass' AND outcome = 'Successful' AND team_name = (SELECT team_name FROM team)
  AND CASE WHEN json_valid(qualifiers) THEN json_extract_string(qualifiers, '$.PassLength') END = 'Short'
