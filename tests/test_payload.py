import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pitchlog.operators.pages import pages_to_load
from pitchlog.operators.payload import flatten_events, parse_pages
from tests.pagekit import event, match_object, page_html, pages_df, qual


def _parsed(spark, pages):
    return parse_pages(pages_to_load(pages_df(spark, pages)))


def _reasons(spark, pages):
    return {r["path"]: r["reason"] for r in _parsed(spark, pages).select("path", "reason").collect()}


def reference_match():
    return match_object(
        events=[
            event(1, 0, x=0, y=0, etype=("Start", 32)),
            event(
                1, 3, x=50.1, y=49.5, playerId=101, second=12, endX=60, endY=40,
                qualifiers=[qual("PassLength", "Short"), qual("Accurate"), qual("Zone", "Left"), qual("Zone", "Center")],
            ),
            event(7, 4, x=20, y=30, etype=("Tackle", 7), outcome="Unsuccessful", playerId=999, second=0, qualifiers=[]),
        ]
    )


def _with_event(**fields):
    e = event(1, 0)
    for k, v in fields.items():
        if v is KeyError:
            e.pop(k)
        else:
            e[k] = v
    return match_object(events=[event(1, 0), e])


def test_rejection_reasons(spark):
    good = match_object()
    no_mcd = match_object()
    no_mcd["matchCentreData"] = None
    long_name = match_object(players={"101": "N" * 101}, events=[event(1, 0, playerId=101)])
    bad_type = _with_event(minute="7")
    # Deliberately corrupted pages, made up for this test.
    pages = [
        ("/in/a.html", page_html(good)),
        ("/in/b.html", "<html><body>consent</body></html>"),
        ("/in/c.html", page_html(body='require.config.params["args"] = { matchId: 1, matchCentreData: {"events": [')),
        ("/in/d.html", b"\xff\xfe not utf-8 " + page_html(good).encode()),
        ("/in/e.html", page_html(no_mcd)),
        ("/in/f.html", page_html(_with_event(x=KeyError))),
        ("/in/g.html", page_html(match_object(start="2025-13-40T00:00:00"))),
        ("/in/h.html", page_html(match_object(events=[]))),
        ("/in/i.html", page_html(long_name)),
        ("/in/j.html", page_html(bad_type)),
        ("/in/k.html", page_html(_with_event(x=None))),
    ]
    assert _reasons(spark, pages) == {
        "/in/a.html": None,
        "/in/b.html": "no_payload",
        "/in/c.html": "bad_json",
        "/in/d.html": "bad_encoding",
        "/in/e.html": "missing_field",
        "/in/f.html": "missing_field",
        "/in/g.html": "bad_date",
        "/in/h.html": "no_events",
        "/in/i.html": "too_long",
        "/in/j.html": "bad_type",
        "/in/k.html": None,
    }


def test_same_file_name_in_two_folders_reads_smallest_path(spark):
    obj = match_object()
    parsed = _parsed(spark, [("/b/x.html", page_html(obj)), ("/a/x.html", page_html(obj)), ("/a/y.txt", page_html(obj))])
    assert [r["path"] for r in parsed.select("path").collect()] == ["/a/x.html"]


def test_empty_and_partial_files_are_not_considered(spark):
    parsed = _parsed(spark, [("/in/empty.html", b""), ("/in/x.html.part", page_html(match_object()))])
    assert parsed.count() == 0


def test_parse_runs_from_json_once_per_page(spark):
    pages = pages_df(spark, [("/in/a.html", page_html(match_object()))])
    flat = flatten_events(parse_pages(pages_to_load(pages)).filter(F.col("reason").isNull()))
    plan = flat._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(matchId,VariantType,true), StructField(matchCentreData") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_emoji_before_the_match_object_do_not_shift_it(spark):
    html = page_html(match_object(match_id=5)).replace("<body>", "<body>" + "\U0001F600" * 60)
    row = parse_pages(pages_to_load(pages_df(spark, [("/in/5.html", html)]))).first()
    assert (row["match_id"], row["reason"]) == (5, None)


def test_a_missing_field_is_reported_before_a_wrong_container(spark):
    obj = match_object(match_id=6, events=[event(1, 0, qualifiers={"type": 1})])
    del obj["matchCentreData"]["startDate"]
    row = parse_pages(pages_to_load(pages_df(spark, [("/in/6.html", page_html(obj))]))).first()
    assert row["reason"] == "missing_field"
