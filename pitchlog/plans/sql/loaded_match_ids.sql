-- Distinct stored match ids.
SELECT DISTINCT match_id FROM match_events
