"""Declared schemas: the page payload, the calendar payload and the event tables.

Inputs are never read with schema inference. The payload schema keeps every
field that page validation must inspect as VARIANT, so that an absent key
(SQL NULL) can be told from an explicit JSON null (a VARIANT null), and so
that the JSON type of each value can be checked.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Marker that introduces the match object inside a saved match page.
PAYLOAD_MARKER_REGEX = r'require\.config\.params\["args"\]\s*='

CORRUPT_FIELD = "_corrupt_record"

_QUALIFIER = "STRUCT<type: STRUCT<displayName: VARIANT>, value: VARIANT>"
_EVENT = (
    "STRUCT<playerId: VARIANT, teamId: VARIANT, minute: VARIANT, second: VARIANT, "
    "x: VARIANT, y: VARIANT, endX: VARIANT, endY: VARIANT, "
    "type: STRUCT<value: VARIANT, displayName: VARIANT>, "
    "outcomeType: STRUCT<displayName: VARIANT>, "
    f"qualifiers: ARRAY<{_QUALIFIER}>>"
)
_TEAM = "STRUCT<teamId: VARIANT, name: VARIANT>"

# The match object embedded in a page; only the fields the jobs read.
PAYLOAD_DDL = (
    "matchId VARIANT, "
    "matchCentreData STRUCT<startDate: VARIANT, "
    f"home: {_TEAM}, away: {_TEAM}, "
    "playerIdNameDictionary: MAP<STRING, VARIANT>, "
    f"events: ARRAY<{_EVENT}>>, "
    f"{CORRUPT_FIELD} STRING"
)

# A parse that only checks that the payload is one well-formed JSON object.
PAYLOAD_SYNTAX_DDL = f"matchId VARIANT, {CORRUPT_FIELD} STRING"

PAYLOAD_JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "mode": "PERMISSIVE",
}

# Saved match pages as a file listing (the shape of a binaryFile scan).
MATCH_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

CALENDAR_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

# Fixed event columns shared by every layout, in table order.
FIXED_EVENT_COLUMNS = [
    "match_id",
    "match_date",
    "player_id",
    "player_name",
    "event_type",
    "event_value",
    "outcome",
    "minuto",
    "secondo",
    "team_id",
    "team_name",
    "start_x",
    "start_y",
    "end_x",
    "end_y",
]

_FIXED_TYPES = {
    "match_id": T.IntegerType(),
    "match_date": T.DateType(),
    "player_id": T.LongType(),
    "player_name": T.StringType(),
    "event_type": T.StringType(),
    "event_value": T.IntegerType(),
    "outcome": T.StringType(),
    "minuto": T.IntegerType(),
    "secondo": T.DoubleType(),
    "team_id": T.IntegerType(),
    "team_name": T.StringType(),
    "start_x": T.DoubleType(),
    "start_y": T.DoubleType(),
    "end_x": T.DoubleType(),
    "end_y": T.DoubleType(),
}

# Events flattened from pages: the fixed columns, the event's position and its qualifiers as JSON text.
FLAT_EVENT_COLUMNS = ["match_id", "event_idx"] + FIXED_EVENT_COLUMNS[1:] + ["qualifiers"]

# The compact event table as this library writes it.
COMPACT_EVENT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("match_id", T.IntegerType()), T.StructField("event_idx", T.IntegerType())]
    + [T.StructField(c, _FIXED_TYPES[c]) for c in FIXED_EVENT_COLUMNS[1:]]
    + [T.StructField("qualifiers", T.StringType())]
)
COMPACT_EVENT_COLUMNS = [f.name for f in COMPACT_EVENT_SCHEMA.fields]

# The compact table as exported from the relational database: player ids are
# doubles and there is no event position.
EXPORTED_EVENT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.DoubleType() if c == "player_id" else _FIXED_TYPES[c]) for c in FIXED_EVENT_COLUMNS]
    + [T.StructField("qualifiers", T.StringType())]
)
EXPORTED_EVENT_COLUMNS = [f.name for f in EXPORTED_EVENT_SCHEMA.fields]

# Fixed columns of the older wide table, with the types that table was written with.
WIDE_FIXED_TYPES = {
    "match_id": T.LongType(),
    "match_date": T.TimestampNTZType(),
    "player_id": T.DoubleType(),
    "player_name": T.StringType(),
    "event_type": T.StringType(),
    "event_value": T.LongType(),
    "outcome": T.StringType(),
    "minuto": T.LongType(),
    "secondo": T.DoubleType(),
    "team_id": T.LongType(),
    "team_name": T.StringType(),
    "start_x": T.DoubleType(),
    "start_y": T.DoubleType(),
    "end_x": T.DoubleType(),
    "end_y": T.DoubleType(),
}

# Length limits of the relational event table (characters).
NAME_MAX_CHARS = 100
LABEL_MAX_CHARS = 50

# Event types that are shots, and the one that is a goal.
SHOT_TYPES = ["MissedShots", "ShotOnPost", "SavedShot", "Goal"]
GOAL_TYPE = "Goal"
PASS_TYPE = "Pass"
SUCCESSFUL = "Successful"

# Page load statuses and rejection reasons, in the order reasons are tested.
STATUS_LOADED, STATUS_SKIPPED, STATUS_DUPLICATE, STATUS_ERROR = "loaded", "skipped", "duplicate", "error"
REJECT_REASONS = [
    "bad_encoding",
    "no_payload",
    "bad_json",
    "missing_field",
    "bad_type",
    "bad_date",
    "no_events",
    "too_long",
]

# The page status report and the rejects table written by every load (partitioned by load_id).
STATUS_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("match_id", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("n_events", T.IntegerType()),
        T.StructField("load_id", T.StringType()),
    ]
)
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("match_id", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("load_id", T.StringType()),
    ]
)
