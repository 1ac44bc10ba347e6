-- First and last date, matches and rows of each qualifier name.
WITH k AS (SELECT match_id, match_date, unnest(CASE WHEN json_valid(qualifiers) AND json_type(qualifiers) = 'OBJECT' THEN json_keys(qualifiers) END) AS name FROM match_events)
SELECT name, min(match_date) AS first_date, max(match_date) AS last_date,
    count(DISTINCT match_id) AS n_matches, count(*) AS n_rows
FROM k GROUP BY name
