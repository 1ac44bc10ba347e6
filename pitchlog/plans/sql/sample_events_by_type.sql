-- First 1,000 stored passes in (match_id, id) order.
SELECT * FROM match_events WHERE event_type = 'Pass' ORDER BY match_id, id LIMIT 1000
