-- Maximal runs of consecutive events by one team within a match.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
),
r AS (
    SELECT *, CASE WHEN lag(team_id) OVER (PARTITION BY match_id ORDER BY id) IS NOT DISTINCT FROM team_id
                   THEN 0 ELSE 1 END AS new_chain
    FROM d WHERE team_id IS NOT NULL
),
c AS (SELECT *, sum(new_chain) OVER (PARTITION BY match_id ORDER BY id ROWS UNBOUNDED PRECEDING) AS chain_no FROM r)
SELECT match_id, CAST(chain_no AS INTEGER) AS chain_no, any_value(team_id) AS team_id, min(id) AS first_id,
    max(id) AS last_id, count(*) AS n_events, arg_min_null(minuto, id) AS start_minute, arg_max_null(minuto, id) AS end_minute
FROM c GROUP BY match_id, chain_no
