-- Distinct qualifier names per stored match.
SELECT DISTINCT match_id, name
FROM (SELECT match_id, unnest(CASE WHEN json_valid(qualifiers) AND json_type(qualifiers) = 'OBJECT' THEN json_keys(qualifiers) END) AS name FROM match_events)
