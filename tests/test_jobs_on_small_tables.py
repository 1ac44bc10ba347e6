"""Jobs over a folder of small tables, all made up for the tests, with their rows written out."""

import datetime as dt

import pytest

from pitchlog.plans import corrections, stored
from tests.pagekit import calendar_df, event, match_object, page_html, pages_df, qual, stored_events

DATE = dt.date(2025, 3, 9)
SAVED = dt.datetime(2025, 3, 10, 12)


def _page(match_id, title="A 1-0 B: Cup", start="2025-03-09T00:00:00", events=None):
    return page_html(match_object(match_id=match_id, start=start, events=events or [event(1, 0), event(2, 1)]), title=title)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    """Matches 1 (stored twice over), 2 and 3 (only saved), 4 (broken), and 8 and 9 in the wide table."""
    root = tmp_path_factory.mktemp("tables")
    broken = match_object(match_id=4)
    broken["matchCentreData"]["events"] = []
    repeated = [event(1, 5, qualifiers=[qual("Zone", "Left"), qual("Zone"), qual("Angle", 1.5), qual("Zone_1", "")]), event(2, 6, qualifiers=None)]
    saved_pages = [
        ("/m/inbox/1 - x.html", _page(1)),
        ("/m/inbox/2 - x.html", _page(2, events=repeated, start="2025-01-01T00:00:00")),
        ("/m/archive/2 - x.html", _page(2, events=repeated, start="2025-01-01T00:00:00")),
        ("/m/inbox/3 - y.html", _page(3, title="C/D &amp; E")),
        ("/m/inbox/3 - z.html", _page(3, title="C/D &amp; E")),
        ("/m/inbox/4 - x.html", page_html(broken)),
        ("/m/inbox/bad.html", b"\xff\xfe<html>"),
        ("/m/inbox/empty.html", ""),
        ("/m/inbox/5 - x.html.part", _page(5)),
    ]
    pages_df(spark, saved_pages, start=SAVED).write.parquet(str(root / "match_pages.parquet"))
    link = '<a href="/matches/{0}/live" id="scoresBtn-{0}">x</a>'
    fixtures = '<script data-hypernova-key="tournamentfixtures">{"tournaments":[{"matches":[{"id":2,"homeScore":null,"awayScore":1},{"id":3}]}]}</script>'
    weeks = [(1, "".join(map(link.format, (1, 2, 4))) + fixtures), (2, link.format(2) + link.format(7))]
    calendar_df(spark, weeks).write.parquet(str(root / "calendar_pages.parquet"))
    base = {"match_id": 1, "match_date": DATE, "event_type": "Pass", "minuto": 1, "team_id": 1, "team_name": "Rosso", "player_id": 7.0}
    rows = [
        base | {"id": 1, "player_name": "Ana  Sol", "qualifiers": '{"Zone": "Left", "Angle": 1.50}'},
        base | {"id": 2, "player_name": "ana sol", "qualifiers": '{"Zone": "Back"}'},
        base | {"id": 3, "player_name": "A. Sol", "qualifiers": "{}"},
        base | {"id": 4, "player_name": "A. Sol", "qualifiers": "{}"},
        base | {"id": 5, "player_id": 8.0, "player_name": "Bo", "minuto": 9, "team_id": 2, "team_name": None},
    ]
    stored_events(spark, rows).write.parquet(str(root / "match_events.parquet"))
    wide = "match_id long, match_date timestamp_ntz, player_id double, player_name string, event_type string, event_value long, outcome string, "
    wide += "minuto long, secondo double, team_id long, team_name string, start_x double, start_y double, end_x double, end_y double, "
    row = (dt.datetime(2020, 5, 1), 7.0, "Ana", "Pass", 1, "Successful", 3, 4.5, 1, "Rosso", 1.0, 2.0, None, None)
    old = [(8, *row, "Yes", None), (8, *row, "Yes", None), (1, *row, None, None)]
    spark.createDataFrame(old, wide + "q_pass_end_x string, q_zone_1 string").write.parquet(str(root / "wide_events.parquet" / "a"))
    spark.createDataFrame([(9, *row, None, "5")], wide + "q_zone_1 string, q_foul string").write.parquet(str(root / "wide_events.parquet" / "b"))
    for part in ("a", "b"):
        for file in (root / "wide_events.parquet" / part).glob("part-*.parquet"):
            file.rename(root / "wide_events.parquet" / f"{part}-{file.name}")
    return str(root)


def _rows(frame, *columns):
    return sorted(map(tuple, frame.select(*(columns or frame.columns)).collect()), key=str)


def test_top_qualifier_names(spark, tables_dir):
    assert _rows(stored.top_qualifier_names_approx_job(spark, tables_dir)) == [("Angle", 1.0), ("Zone", 2.0)]


def test_player_name_variants(spark, tables_dir):
    assert _rows(stored.player_name_variants_job(spark, tables_dir)) == [(7, 3, 2, ["A. Sol", "Ana  Sol", "ana sol"])]


def test_scan_event_table(spark, tables_dir):
    got = _rows(stored.scan_event_table_job(spark, tables_dir), "id", "player_id", "qualifiers")
    assert got == [(1, 7, '{"Angle":1.50,"Zone":"Left"}'), (2, 7, '{"Zone":"Back"}'), (3, 7, "{}"), (4, 7, "{}"), (5, 8, None)]


def test_union_event_stores(spark, tables_dir):
    got = _rows(stored.union_event_stores_job(spark, tables_dir), "source", "id", "match_id", "match_date", "qualifiers")
    old = dt.date(2020, 5, 1)
    wide = [(1, "{}"), (8, '{"PassEndX":"Yes"}'), (8, '{"PassEndX":"Yes"}'), (9, '{"Foul":"5"}')]
    compact = ['{"Angle":1.50,"Zone":"Left"}', '{"Zone":"Back"}', "{}", "{}", None]
    expected = [("wide", None, m, old, q) for m, q in wide] + [("compact", i, 1, DATE, q) for i, q in enumerate(compact, 1)]
    assert got == sorted(expected, key=str)


def test_match_summary(spark, tables_dir):
    assert _rows(stored.match_summary_job(spark, tables_dir)) == [(1, DATE, 4, 2, 1, 9, 2)]


def test_compare_pages_with_store(spark, tables_dir):
    assert _rows(corrections.compare_pages_with_store_job(spark, tables_dir)) == [(1, 2, 4, 2, 4)]
