"""Player, repair and promotion jobs on a few stored rows, all made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlog.functions.qualifiers import normalize_object_json
from pitchlog.plans import models, players, stored, upkeep
from pitchlog.schemas import EXPORTED_EVENT_SCHEMA

DATE = dt.date(2024, 3, 2)


def _events(spark, rows):
    blank = dict.fromkeys(EXPORTED_EVENT_SCHEMA.names) | {"match_id": 1, "match_date": DATE}
    return spark.createDataFrame([tuple((blank | {"id": i} | r).values()) for i, r in enumerate(rows)], EXPORTED_EVENT_SCHEMA)


def test_player_minutes(spark):
    team = ", ".join(str(p) for p in range(1, 13))
    rows = [
        {"event_type": "FormationSet", "minuto": 0, "qualifiers": f'{{"InvolvedPlayers": "{team}"}}'},
        {"event_type": "SubstitutionOff", "player_id": 1.0, "minuto": 60},
        {"event_type": "SubstitutionOn", "player_id": 12.0, "minuto": 60},
        {"event_type": "SubstitutionOff", "player_id": 12.0, "minuto": 40},
        {"event_type": "Card", "player_id": 2.0, "minuto": 70, "qualifiers": '{"CardType": "SecondYellow"}'},
        {"event_type": "Card", "player_id": 3.0, "minuto": 71, "qualifiers": '{"CardType": "Yellow"}'},
        {"event_type": "SubstitutionOn", "player_id": 13.0, "minuto": None},
        {"event_type": "End", "minuto": 94},
    ]
    got = {r.player_id: tuple(r)[2:] for r in players.player_minutes(_events(spark, rows + rows)).collect()}
    stays = {1: (True, 0, 60, 60), 2: (True, 0, 70, 70), 12: (False, 60, 94, 34)}
    assert got == stays | {p: (True, 0, 94, 94) for p in range(3, 12)}


def test_cell_values_are_the_limit_of_repeated_moves():
    rng = np.random.default_rng(4)
    moves = rng.integers(0, 5, (6, 6)).astype(float)
    moves[4:, :4] = 0  # the last two cells never lead to a goal
    goals = np.array([3.0, 0, 1, 0, 0, 0])
    actions = moves.sum(axis=1) + goals + 1
    actions[4:] -= 1
    limit = np.zeros(6)
    for _ in range(5000):
        limit = (goals + moves @ limit) / actions
    assert np.allclose(players.cell_values(actions, goals, moves), limit, atol=1e-12)


def test_expected_threat(spark):
    near, far = {"start_x": 95.0, "start_y": 50.0}, {"start_x": 5.0, "start_y": 50.0}
    forward = far | {"end_x": 95.0, "end_y": 50.0, "event_type": "Pass", "player_id": 7.0}
    rows = [
        near | {"event_type": "Goal", "minuto": 1},
        near | {"event_type": "SavedShot"},
        near | {"event_type": "Goal", "minuto": 2, "qualifiers": '{"OwnGoal": "Yes"}'},
        forward | {"outcome": "Successful"},
        forward | {"outcome": "Unsuccessful"},
    ]
    got, cells = players.expected_threat(stored.distinct_events(_events(spark, rows)))
    assert [tuple(r) for r in got.collect()] == [(7, 1, pytest.approx(0.25))]
    assert {(r.cell_x, r.cell_y): r.value for r in cells.where("value > 0").collect()} == {(9, 5): 0.5, (0, 5): 0.25}


def test_repair_restores_dates_and_keeps_each_event_once(spark):
    rows = [
        {"minuto": 1, "qualifiers": "{}"},
        {"minuto": 1, "qualifiers": "{}", "match_date": None},
        {"minuto": 1},
        {"minuto": 2},
        {"minuto": 2},
        {"minuto": 3, "match_id": 2, "match_date": None},
    ]
    once = upkeep.repair_events(_events(spark, rows))
    assert {r.id: r.match_date for r in once.collect()} == {0: DATE, 3: DATE, 5: None}
    assert sorted(map(str, upkeep.repair_events(once).collect())) == sorted(map(str, once.collect()))


def test_promotion_needs_fill_and_reads(spark):
    wide = spark.createDataFrame([("1", None, "a"), ("2", None, None)], "q_zone_1 string, q_zone string, q_pass_length string")
    runs = spark.createDataFrame([(["Zone_1", "Zone_1", None],), (["passlength"],), (None,), ([],)], "qualifiers array<string>")
    got = {r.name: tuple(r)[1:] for r in upkeep.qualifier_column_promotion(wide, runs).collect()}
    assert got == {"Zone_1": (1.0, 1, 0.25, True), "Zone": (0.0, 0, 0.0, False), "PassLength": (0.5, 0, 0.0, False)}


def test_season_ranks_sum_to_one(spark):
    links = [(1, s, a, b, 2) for s in ("2022/2023", "2023/2024") for a, b in ((1, 2), (2, 3), (1, 3))]
    frame = spark.createDataFrame(links, "team_id int, season string, passer_id long, receiver_id long, n_passes long")
    sums = models.pass_network_rank(frame, by_season=True).groupBy("season").agg(F.sum("rank"), F.count("*")).collect()
    assert sorted(tuple(r) for r in sums) == [(s, pytest.approx(1.0), 3) for s in ("2022/2023", "2023/2024")]


def test_qualifier_values_keep_their_text(spark):
    text = '{"b": 1.50, "a": "x: 2.0,", "n": null, "l": [1.0, "q\\"3.0"], "t": true}'
    counts = stored.qualifier_value_counts(_events(spark, [{"qualifiers": text}]))
    expected = {"b": "1.50", "a": "x: 2.0,", "n": "null", "l": '[1.0,"q\\"3.0"]', "t": "true"}
    assert {r.name: r.value for r in counts.collect()} == expected
    normal = spark.createDataFrame([(text,)], "t string").select(normalize_object_json(F.col("t"))).first()[0]
    assert normal == '{"a":"x: 2.0,","b":1.50,"l":[1.0,"q\\"3.0"],"n":null,"t":true}'


def test_repair_spreads_a_large_store_over_more_tasks(spark):
    rows = [{"match_id": m, "minuto": i} for m in range(20) for i in range(2)]
    repaired = upkeep.repair_events(_events(spark, rows + rows), events_per_task=4)
    assert repaired.rdd.getNumPartitions() == 20
    assert repaired.count() == 40
