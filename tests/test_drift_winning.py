"""Source drift and chances by minute, on small tables made up for the tests."""

import datetime as dt

import numpy as np

from pitchlog.plans.drift import source_drift
from pitchlog.plans.stored import distinct_events
from pitchlog.plans.winning import result_chances, win_probability
from tests.pagekit import stored_events


def test_drift_counts_types_qualifiers_and_missing_values(spark):
    new = stored_events(spark, [{"id": 1, "match_id": 1, "event_type": "Pass", "qualifiers": '{"Zone": "Left", "Zone_1": "Back"}'}])
    old = stored_events(spark, [{"id": 2, "match_id": 2, "event_type": "pass", "minuto": 3, "qualifiers": '{"Zone": null}'}, {"id": 3, "match_id": 2}])
    rows = {(r.kind, r.name): tuple(r)[2:] for r in source_drift(new, old).collect()}
    assert rows["event_type", "Pass"] == (1, 0, 1.0, 0.0)
    assert rows["event_type", "pass"] == (0, 1, 0.0, 0.5)
    assert rows["qualifier", "Zone"] == (1, 1, 1.0, 0.5)
    assert rows["qualifier", "Zone_1"] == (1, 0, 1.0, 0.0)
    assert rows["missing", "minuto"] == (1, 1, 1.0, 0.5)
    assert rows["missing", "event_type"] == (0, 1, 0.0, 0.5)
    assert ("missing", "match_id") not in rows
    assert {r.share_new for r in source_drift(new.limit(0), old).collect()} == {None}


def test_result_chances_equal_a_sum_over_all_scores():
    lead, a, b = np.array([0, 2, -1, -60]), np.array([1.4, 0.3, 2.0, 0.0]), np.array([0.8, 1.9, 0.0, 0.5])
    rng = np.random.default_rng(3)
    drawn = lead[:, None] + rng.poisson(a[:, None], (4, 400_000)) - rng.poisson(b[:, None], (4, 400_000))
    direct = np.stack([(drawn > 0).mean(axis=1), (drawn == 0).mean(axis=1), (drawn < 0).mean(axis=1)], axis=1)
    assert np.abs(result_chances(lead, a, b) - direct).max() < 0.005


def _match(match_id, teams, goals, last=90):
    """Goals as (minute, team, own goal), between a first and a last event of both teams."""
    base = {"match_id": match_id, "match_date": dt.date(2025, 3, 9)}
    rows = [base | {"minuto": m, "team_id": t, "team_name": f"T{t}", "event_type": "Pass"} for t in teams for m in (0, last)]
    rows += [base | {"minuto": m, "team_id": t, "team_name": f"T{t}", "event_type": "Goal", "qualifiers": '{"OwnGoal": "Yes"}' if own else "{}"} for m, t, own in goals]
    return rows


def _chances(spark, *matches):
    rows = [r | {"id": i} for i, r in enumerate(r for m in matches for r in m)]
    return {(r.match_id, r.minuto): tuple(r)[2:] for r in win_probability(distinct_events(stored_events(spark, rows))).collect()}


def test_chances_know_the_score_but_not_what_follows(spark):
    others = _match(2, (1, 3), [(20, 1, False), (70, 3, False)]), _match(3, (2, 3), [(80, 2, False)])
    first = _chances(spark, _match(1, (1, 2), [(10, 1, False), (30, 1, True), (60, 2, False)]), *others)
    other_end = _chances(spark, _match(1, (1, 2), [(10, 1, False), (30, 1, True), (75, 1, False), (None, 1, False)]), *others)
    assert [first[1, m][:4] for m in (0, 10, 30, 60, 90)] == [(1, 2, 0, 0), (1, 2, 1, 0), (1, 2, 1, 1), (1, 2, 1, 2), (1, 2, 1, 2)]
    for minute in (0, 10, 30):
        assert np.allclose(first[1, minute][4:], other_end[1, minute][4:], atol=1e-12)
    assert all(abs(sum(r[4:]) - 1) < 1e-12 and min(r[4:]) >= 0 for r in first.values())
    assert first[1, 90][6] > 0.95
    assert len(_chances(spark, _match(1, (1, 2), []))) == 2
