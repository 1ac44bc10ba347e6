"""Corrections, forecasts and promoted qualifier columns, on small tables made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlog.plans import corrections, forecast, stored, upkeep
from pitchlog.schemas import EXPORTED_EVENT_COLUMNS
from tests.pagekit import calendar_df, event, match_object, page_html, pages_df, qual, stored_events


def _same(spark, *texts):
    """Groups of the texts that compare as equal, by position."""
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", corrections.comparable_qualifiers(F.col("t")).alias("n"))
    groups = {}
    for i, n in sorted(map(tuple, frame.collect())):
        groups.setdefault(n, []).append(i)
    return sorted(groups.values())


def test_qualifier_objects_compare_by_value(spark):
    texts = ['{"a": "1.00", "b": "x"}', '{"b":"x","a":1}', '{"a": 1.0, "b": "X"}', '{"b": "x", "a": "01"}', None, "{}", "[1]", '{"a": true}', '{"a": "true"}']
    texts += ['{"a": null}', '{"a": "100"}', '{"a": 100.0}', '{"a": "-0.0"}', '{"a": 0}', '{"a": "0.10"}', '{"a": ".1"}']
    assert _same(spark, *texts) == [[0, 1, 3], [2], [4], [5], [6], [7], [8], [9], [10, 11], [12, 13], [14], [15]]


def _page(match_id, xs, **extra):
    return page_html(match_object(match_id=match_id, events=[event(1, i, x=x, qualifiers=[qual("Angle", "1.50")], **extra) for i, x in enumerate(xs)]))


def _stored(spark, match_id, xs, first_id):
    base = {"match_id": match_id, "match_date": dt.date(2025, 3, 9), "event_type": "Pass", "event_value": 1, "outcome": "Successful"}
    base |= {"team_id": 1, "team_name": "Rosso", "start_y": 50.0, "qualifiers": '{"Angle": "1.5"}'}
    return [base | {"id": first_id + i, "minuto": i, "start_x": x} for i, x in enumerate(xs)]


def test_corrections_are_found_and_taken_over_once(spark):
    rows = _stored(spark, 1, [1.0, 2.0], 10) + _stored(spark, 1, [1.0, 2.0], 20) + _stored(spark, 2, [5.0, 6.0, 7.0], 30) + _stored(spark, 9, [1.0], 50)
    events = stored_events(spark, rows)
    pages = pages_df(
        spark,
        [("/a/1.html", _page(1, [1.0, 2.0])), ("/a/2.html", _page(2, [5.0, 6.0, 7.0])), ("/b/2 late.html", _page(2, [5.0, 6.5])), ("/a/3.html", _page(3, [1.0]))],
    )
    kept = corrections.compare_events(
        stored_events(spark, _stored(spark, 1, [1.0, 2.0], 0) + _stored(spark, 2, [5.0, 6.5], 0) + _stored(spark, 3, [1.0], 0)), events
    )
    assert sorted(map(tuple, kept.collect())) == [(1, 2, 2, 0, 0), (2, 2, 3, 1, 2)]

    fresh = corrections.refresh_events(pages, events)
    got = sorted((r.id, r.match_id, r.start_x) for r in fresh.collect())
    assert got == [(10, 1, 1.0), (11, 1, 2.0), (20, 1, 1.0), (21, 1, 2.0), (50, 9, 1.0), (51, 2, 5.0), (52, 2, 6.5)]
    again = corrections.refresh_events(pages, fresh.withColumn("player_id", F.col("player_id").cast("double")).select(*EXPORTED_EVENT_COLUMNS))
    assert sorted(map(str, again.collect())) == sorted(map(str, fresh.collect()))


def test_strengths_are_the_direct_penalised_fit():
    """Against Newton's method on the full design matrix, one row per team and match."""
    rng = np.random.default_rng(5)
    n, rows = 7, 300
    team = rng.integers(0, n, rows)
    opponent = (team + rng.integers(1, n, rows)) % n
    home, goals = rng.integers(0, 2, rows).astype(float), rng.poisson(1.4 + team / 3).astype(float)
    design = np.zeros((rows, 2 * n + 2))
    design[:, 0], design[:, 1] = 1, home
    design[np.arange(rows), 2 + team] = 1
    design[np.arange(rows), 2 + n + opponent] = -1
    x = np.zeros(2 * n + 2)
    for _ in range(50):
        means = np.exp(design @ x)
        x += np.linalg.solve(design.T @ (design * means[:, None]) + np.eye(len(x)), design.T @ (goals - means) - x)
    assert np.allclose(forecast.fit_strengths(team, opponent, home, np.ones(rows), goals), x, atol=1e-8)


def test_outcome_chances_are_sums_over_all_scores():
    for home, away in ((0.3, 2.5), (1.4, 1.4), (9.0, 0.01)):
        mass = lambda k, m: math.exp(-m) * m**k / math.factorial(k)
        scores = {(h, a): mass(h, home) * mass(a, away) for h in range(60) for a in range(60)}
        expected = [sum(p for (h, a), p in scores.items() if sign(h - a)) for sign in (lambda d: d > 0, lambda d: d == 0, lambda d: d < 0)]
        assert forecast.outcome_chances(np.array([home]), np.array([away]))[0] == pytest.approx(expected, abs=1e-12)


def _calendar(spark, *weeks):
    script = '<script type="application/json" data-hypernova-key="tournamentfixtures">{{"tournaments": [{{"matches": [{}]}}]}}</script>'
    match = '{{"id": {}, "startTime": "{}", "homeTeamId": {}, "awayTeamId": {}, "homeScore": {}, "awayScore": {}}}'
    return calendar_df(spark, [(i, script.format(", ".join(match.format(*m) for m in week))) for i, week in enumerate(weeks)])


def test_forecast_and_outlook_of_a_small_season(spark):
    week = "2024-10-0{}T15:00:00"
    calendar = _calendar(
        spark,
        [(1, week.format(1), 11, 12, "null", "null"), (2, week.format(2), 12, 13, "null", "null"), (4, "soon", 11, 13, "null", "null")],
        [(1, week.format(1), 11, 12, 2, 0), (2, week.format(2), 12, 13, 1, 1), (3, week.format(3), 13, 11, "null", "null"), ("null", week.format(3), 13, 11, "null", "null")],
    )
    fixtures = forecast.latest_fixtures(calendar)
    columns = "match_id int, team_id int, team_name string, match_date date, goals_for long, goals_against long, opponent_id int"
    date = dt.date(2024, 10, 1)
    results = spark.createDataFrame([(1, 11, "A", date, 2, 0, 12), (1, 12, "B", date, 0, 2, 11)], columns)
    stored_ids = spark.createDataFrame([(1,), (1,)], "match_id int")
    rows = {r.match_id: r for r in forecast.fixture_forecast(fixtures, results, stored_ids).collect()}
    assert set(rows) == {3, 4} and all(r.p_home + r.p_draw + r.p_away == pytest.approx(1) for r in rows.values())
    # One home match, 2-0: the fit has a slope of zero in every parameter.
    level, advantage, strengths = forecast.team_strengths(results, fixtures)
    a = {r.team_id: r for r in strengths.collect()}
    host, guest = math.exp(level + advantage + a[11].attack - a[12].defence), math.exp(level + a[12].attack - a[11].defence)
    slopes = (2 - host - guest - level, 2 - host - advantage, 2 - host - a[11].attack, -guest - a[12].attack, guest - a[11].defence, host - 2 - a[12].defence)
    assert slopes == pytest.approx([0] * 6, abs=1e-8)
    assert rows[3].away_goals == pytest.approx(math.exp(level + a[11].attack))
    assert rows[3].home_goals == pytest.approx(math.exp(level + advantage - a[11].defence))

    # Team 13 has one point, 11 three and 12 one; 13 passes 11 only by winning by enough goals.
    outlook = {r.team_id: r for r in forecast.season_outlook(fixtures, results, stored_ids).collect()}
    assert {t: (r.season, r.points, r.n_open) for t, r in outlook.items()} == {t: ("2024/2025", p, o) for t, p, o in ((11, 3, 1), (12, 1, 0), (13, 1, 1))}
    assert outlook[11].exp_points == pytest.approx(3 + 3 * rows[3].p_away + rows[3].p_draw)
    assert outlook[13].p_first == pytest.approx(rows[3].p_home, abs=0.01)
    assert sum(r.p_first for r in outlook.values()) == pytest.approx(1)
    assert sum(r.exp_rank for r in outlook.values()) == pytest.approx(6)


def test_promoted_qualifiers_are_filtered_in_the_scan(spark, tmp_path):
    texts = ['{"PassLength": "Short", "Zone_1": 1.50}', '{"PassLength":"Long","Zone":"x"}', '{"passlength": "Short"}', '{"PassLength": null, "Zone_1": ""}', None, "[]", '{"Zone_1": [1.0, "a"]}']
    rows = [{"id": i, "match_id": 1, "event_type": "Pass", "team_name": "T", "outcome": "Successful", "minuto": i, "qualifiers": t} for i, t in enumerate(texts)]
    events = stored_events(spark, rows)
    promoted = upkeep.with_qualifier_columns(events, ["PassLength", "Zone_1"])
    got = {r.id: (r.q_pass_length, r.q_zone_1) for r in promoted.collect()}
    assert got == {0: ("Short", "1.50"), 1: ("Long", None), 2: (None, None), 3: (None, ""), 4: (None, None), 5: (None, None), 6: (None, '[1.0,"a"]')}
    promoted.write.parquet(str(tmp_path / "events"))
    short = stored.team_short_passes(spark.read.parquet(str(tmp_path / "events")), "T")
    assert short.collect() == stored.team_short_passes(events, "T").collect() != []
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = stored.team_short_passes(spark.read.parquet(str(tmp_path / "events")), "T")._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(q_pass_length,Short)" in plan.split("PushedFilters:")[1]
    assert "qualifiers" not in plan.split("ReadSchema:")[1]


def _rows_scanned(frame):
    frame.collect()
    leaf = frame._jdf.queryExecution().executedPlan().collectLeaves().head()
    return leaf.metrics().get("numOutputRows").get().value()
