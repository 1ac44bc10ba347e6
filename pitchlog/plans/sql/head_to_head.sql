-- Record between every pair of teams that met.
WITH d AS (
    SELECT match_id, match_date, player_id, player_name, event_type, event_value, outcome, minuto, secondo,
           team_id, team_name, start_x, start_y, end_x, end_y, qualifiers, min(id) AS id, count(*) AS copies
    FROM match_events GROUP BY ALL
),
teams AS (
    SELECT match_id, team_id, max(team_name) AS team_name FROM d
    WHERE team_name IS NOT NULL AND team_id IS NOT NULL GROUP BY match_id, team_id
),
t AS (SELECT * FROM teams WHERE match_id IN (SELECT match_id FROM teams GROUP BY match_id HAVING count(*) = 2)),
dates AS (SELECT match_id, max(match_date) AS match_date FROM d GROUP BY match_id),
goals AS (
    SELECT match_id, team_id, coalesce(list_contains(CASE WHEN json_valid(qualifiers) AND json_type(qualifiers) = 'OBJECT' THEN json_keys(qualifiers) END, 'OwnGoal'), false) AS own
    FROM d WHERE event_type = 'Goal'
),
results AS (
    SELECT a.match_id, a.team_id, a.team_name, dt.match_date, b.team_id AS opponent_id,
        (SELECT count(*) FROM goals g WHERE g.match_id = a.match_id
            AND ((g.team_id = a.team_id AND NOT g.own) OR (g.team_id = b.team_id AND g.own))) AS goals_for,
        (SELECT count(*) FROM goals g WHERE g.match_id = a.match_id
            AND ((g.team_id = b.team_id AND NOT g.own) OR (g.team_id = a.team_id AND g.own))) AS goals_against
    FROM t a JOIN t b ON a.match_id = b.match_id AND a.team_id <> b.team_id JOIN dates dt ON dt.match_id = a.match_id
)
SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS matches,
    count(*) FILTER (WHERE goals_for > goals_against) AS wins_a,
    count(*) FILTER (WHERE goals_for < goals_against) AS wins_b,
    count(*) FILTER (WHERE goals_for = goals_against) AS draws,
    sum(goals_for) AS goals_a, sum(goals_against) AS goals_b
FROM results WHERE team_id < opponent_id GROUP BY team_id, opponent_id
