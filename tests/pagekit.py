"""Builds saved match pages and calendar pages for tests. All teams, players and values are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from pitchlog.schemas import CALENDAR_PAGES_SCHEMA, MATCH_PAGES_SCHEMA


def event(team, minute, x=50.0, y=50.0, etype=("Pass", 1), outcome="Successful", **extra):
    e = {"teamId": team, "minute": minute, "x": x, "y": y, "type": {"value": etype[1], "displayName": etype[0]}, "outcomeType": {"displayName": outcome}}
    e.update(extra)
    return e


def qual(name, value=None):
    q = {"type": {"displayName": name}}
    if value is not None:
        q["value"] = value
    return q


def match_object(match_id=1001, start="2025-03-09T00:00:00", home=(1, "Rosso"), away=(2, "Blu"), players=None, events=None):
    return {
        "matchId": match_id,
        "matchCentreData": {
            "startDate": start,
            "home": {"teamId": home[0], "name": home[1]},
            "away": {"teamId": away[0], "name": away[1]},
            "playerIdNameDictionary": players if players is not None else {"101": "Player One"},
            "events": events if events is not None else [event(1, 0)],
        },
        "matchCentreEventTypeJson": {},
        "formationIdNameMappings": {},
    }


def payload_text(obj: dict) -> str:
    """The match object as a page embeds it: top-level keys bare, inner keys quoted."""
    parts = [f"    {k}: {json.dumps(v, ensure_ascii=False)}" for k, v in obj.items()]
    return "{\n" + ",\n".join(parts) + "\n}"


def page_html(obj: dict | None = None, title="Rosso 1-0 Blu: League 2024/2025", body: str | None = None) -> str:
    script = body if body is not None else f'require.config.params["args"] = {payload_text(obj)};'
    return (
        f"<html><head><title>{title}</title></head><body><script>\n{script}\n</script>"
        "<script>var matchCentreData = {};</script></body></html>"
    )


def pages_df(spark: SparkSession, pages: list[tuple[str, str | bytes]], start=dt.datetime(2025, 3, 10, 12, 0)) -> DataFrame:
    """Rows of the saved-pages table; each page is (path, html text or raw bytes), saved a minute apart."""
    rows = []
    for i, (path, html) in enumerate(pages):
        content = html if isinstance(html, bytes) else html.encode("utf-8")
        rows.append((path, start + dt.timedelta(minutes=i), len(content), bytearray(content)))
    return spark.createDataFrame(rows, MATCH_PAGES_SCHEMA)


def calendar_df(spark: SparkSession, pages: list[tuple[int, str]], start=dt.datetime(2025, 3, 1)) -> DataFrame:
    rows = [(pid, f"https://calendar.example/week/{pid}", start + dt.timedelta(days=7 * i), html) for i, (pid, html) in enumerate(pages)]
    return spark.createDataFrame(rows, CALENDAR_PAGES_SCHEMA)


def stored_events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A stored compact table (exported layout) from partial rows; absent columns are null."""
    from pitchlog.schemas import EXPORTED_EVENT_COLUMNS, EXPORTED_EVENT_SCHEMA

    return spark.createDataFrame([tuple(r.get(c) for c in EXPORTED_EVENT_COLUMNS) for r in rows], EXPORTED_EVENT_SCHEMA)
