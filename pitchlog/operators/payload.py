"""Find, parse and check the match object embedded in saved match pages.

Each page is parsed exactly once with ``from_json`` into a struct whose
checked leaves are VARIANT. All checks are array higher-order functions over
the page's events, so a page is accepted or rejected as a whole without a
shuffle, and one bad page never stops a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.functions.qualifiers import final_names_sql, raw_names_sql, sorted_object_json, values_sql
from pitchlog.functions.text import first_title
from pitchlog.functions.variant import (
    as_type,
    given,
    int_or_null,
    is_int,
    is_str,
    num_or_null,
    present,
    scalar_or_null,
    str_or_null,
)
from pitchlog.schemas import (
    CORRUPT_FIELD,
    LABEL_MAX_CHARS,
    NAME_MAX_CHARS,
    PAYLOAD_DDL,
    PAYLOAD_JSON_OPTIONS,
    PAYLOAD_MARKER_REGEX,
    PAYLOAD_SYNTAX_DDL,
)


def decode_html(content: Column) -> Column:
    """Page bytes as text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(content.cast("string"))


def with_payload_text(pages: DataFrame) -> DataFrame:
    """Add ``payload``: the page text from the first '{' after the first payload marker; null without one.

    The text is split at the marker, so no position is carried from one
    function to another that counts characters differently.
    """
    rest = pages.withColumn("_rest", F.get(F.split("html", PAYLOAD_MARKER_REGEX, 2), 1))
    brace = F.locate("{", F.col("_rest"))
    return rest.withColumn("payload", F.when(brace > 0, F.substr("_rest", brace))).drop("_rest")


def read_match_ids(pages: DataFrame) -> DataFrame:
    """(path, file_name, match_id) of each page; null where the page yields no match id.

    The payload is only checked to be well-formed: its events are skipped over,
    not built, which costs a fraction of ``parse_pages``. Both give a page the
    same match id.
    """
    text = with_payload_text(pages.withColumn("html", decode_html(F.col("content"))))
    outline = F.from_json("payload", PAYLOAD_SYNTAX_DDL, PAYLOAD_JSON_OPTIONS)
    match_id = F.expr(f"CASE WHEN {is_int('p.matchId')} THEN {as_type('p.matchId', 'int')} END")
    return text.select("path", "file_name", F.explode(F.array(outline)).alias("p")).select("path", "file_name", match_id.alias("match_id"))


def _event_checks():
    e = "e"
    missing = " OR ".join(
        [
            f"NOT {present(f'{e}.type.displayName')}",
            f"NOT {present(f'{e}.type.value')}",
            f"NOT {present(f'{e}.outcomeType.displayName')}",
            f"NOT {present(f'{e}.minute')}",
            f"NOT {present(f'{e}.teamId')}",
            f"NOT {present(f'{e}.x')}",
            f"NOT {present(f'{e}.y')}",
            f"exists(coalesce({e}.qualifiers, array()), q -> NOT {given('q.type.displayName')})",
        ]
    )
    typed = " AND ".join(
        [
            int_or_null(f"{e}.playerId"),
            int_or_null(f"{e}.teamId"),
            int_or_null(f"{e}.minute"),
            num_or_null(f"{e}.second"),
            num_or_null(f"{e}.x"),
            num_or_null(f"{e}.y"),
            num_or_null(f"{e}.endX"),
            num_or_null(f"{e}.endY"),
            int_or_null(f"{e}.type.value"),
            str_or_null(f"{e}.type.displayName"),
            str_or_null(f"{e}.outcomeType.displayName"),
            f"forall(coalesce({e}.qualifiers, array()), q -> {is_str('q.type.displayName')} AND {scalar_or_null('q.value')})",
        ]
    )
    return missing, typed


def _player_name_sql(e: str) -> str:
    return f"{as_type(f'try_element_at(p_dict, cast({as_type(e + '.playerId', 'bigint')} AS STRING))', 'string')}"


def _team_name_sql(e: str) -> str:
    team = as_type(f"{e}.teamId", "int")
    return f"CASE WHEN {team} = away_team_id THEN away_team_name WHEN {team} = home_team_id THEN home_team_name END"


def parse_pages(pages: DataFrame, keep_html: bool = False) -> DataFrame:
    """One row per page: its match id, header, events and rejection reason.

    Input columns: path, file_name, modified_at, content (and optionally html).
    Output columns: path, file_name, modified_at, match_id, reason, start_date,
    match_date, home/away team id and name, n_events, title, content (kept for
    rejected pages only), and the parsed ``events`` and ``p_dict`` for the
    flattening step. ``keep_html`` also keeps the decoded page text.
    """
    if "html" not in pages.columns:
        pages = pages.withColumn("html", decode_html(F.col("content")))
    text = with_payload_text(pages)
    parsed = text.select(
        "*",
        F.explode(F.array(F.from_json("payload", PAYLOAD_DDL, PAYLOAD_JSON_OPTIONS))).alias("p"),
    )
    corrupt = F.col(f"p.{CORRUPT_FIELD}").isNotNull()
    syntax = F.from_json("payload", PAYLOAD_SYNTAX_DDL, PAYLOAD_JSON_OPTIONS)
    staged = parsed.select(
        "path",
        "file_name",
        "modified_at",
        "content",
        F.col("html") if keep_html else F.lit(None).cast("string").alias("html"),
        first_title(F.col("html")).alias("title"),
        F.col("html").isNull().alias("_bad_encoding"),
        F.col("payload").isNull().alias("_no_payload"),
        corrupt.alias("_corrupt"),
        F.when(corrupt, syntax).alias("_syntax"),
        "p",
    )
    mcd = "p.matchCentreData"
    missing_event, typed_event = _event_checks()
    header_missing = " OR ".join(
        [
            f"NOT {given('p.matchId')}",
            f"{mcd} IS NULL",
            f"NOT {given(mcd + '.startDate')}",
            f"{mcd}.home IS NULL",
            f"NOT {given(mcd + '.home.teamId')}",
            f"NOT {given(mcd + '.home.name')}",
            f"{mcd}.away IS NULL",
            f"NOT {given(mcd + '.away.teamId')}",
            f"NOT {given(mcd + '.away.name')}",
            f"{mcd}.playerIdNameDictionary IS NULL",
            f"{mcd}.events IS NULL",
        ]
    )
    header_typed = " AND ".join(
        [
            is_int("p.matchId"),
            is_str(mcd + ".startDate"),
            is_int(mcd + ".home.teamId"),
            is_str(mcd + ".home.name"),
            is_int(mcd + ".away.teamId"),
            is_str(mcd + ".away.name"),
            f"forall(map_values({mcd}.playerIdNameDictionary), v -> {str_or_null('v')})",
        ]
    )
    match_id_v = "CASE WHEN _corrupt THEN _syntax.matchId ELSE p.matchId END"
    fields = staged.select(
        "path",
        "file_name",
        "modified_at",
        "content",
        "html",
        "title",
        "_bad_encoding",
        "_no_payload",
        (F.col("_corrupt") & F.col(f"_syntax.{CORRUPT_FIELD}").isNotNull()).alias("_bad_json"),
        F.col("_corrupt").alias("_bad_container"),
        F.expr(f"CASE WHEN {is_int(match_id_v)} THEN {as_type(match_id_v, 'int')} END").alias("match_id"),
        F.expr(f"coalesce({header_missing}, true)").alias("_missing_header"),
        F.expr(f"coalesce(NOT ({header_typed}), true)").alias("_bad_header_type"),
        F.expr(as_type(mcd + ".startDate", "string")).alias("start_date"),
        F.expr(as_type(mcd + ".home.teamId", "int")).alias("home_team_id"),
        F.expr(as_type(mcd + ".home.name", "string")).alias("home_team_name"),
        F.expr(as_type(mcd + ".away.teamId", "int")).alias("away_team_id"),
        F.expr(as_type(mcd + ".away.name", "string")).alias("away_team_name"),
        F.col(mcd + ".playerIdNameDictionary").alias("p_dict"),
        F.col(mcd + ".events").alias("events"),
    )
    # The checks sit inside a generator so that a later filter on the reason
    # cannot be pushed below them and re-run every array pass a second time.
    checks = F.struct(
        F.expr(f"coalesce(exists(events, e -> {missing_event}), false)").alias("_missing_event"),
        F.expr(f"NOT coalesce(forall(events, e -> {typed_event}), true)").alias("_bad_event_type"),
        F.expr("try_to_date(substr(start_date, 1, 10), 'yyyy-MM-dd')").alias("match_date"),
        F.expr(
            "coalesce(exists(events, e -> "
            f"length({_player_name_sql('e')}) > {NAME_MAX_CHARS} OR length({_team_name_sql('e')}) > {NAME_MAX_CHARS} "
            f"OR length({as_type('e.type.displayName', 'string')}) > {LABEL_MAX_CHARS} "
            f"OR length({as_type('e.outcomeType.displayName', 'string')}) > {LABEL_MAX_CHARS}), false)"
        ).alias("_too_long"),
    )
    checked = fields.select("*", F.explode(F.array(checks)).alias("_c")).select("*", "_c.*").drop("_c")
    reason = (
        F.when(F.col("_bad_encoding"), "bad_encoding")
        .when(F.col("_no_payload"), "no_payload")
        .when(F.col("_bad_json"), "bad_json")
        .when(F.col("_missing_header") | F.col("_missing_event"), "missing_field")
        .when(F.col("_bad_container") | F.col("_bad_header_type") | F.col("_bad_event_type"), "bad_type")
        .when(F.col("match_date").isNull(), "bad_date")
        .when(F.size("events") == 0, "no_events")
        .when(F.col("_too_long"), "too_long")
    )
    out = checked.withColumn("reason", reason)
    return out.select(
        "path",
        "file_name",
        "modified_at",
        "match_id",
        "reason",
        (~F.col("_bad_encoding") & ~F.col("_no_payload") & ~F.col("_bad_json")).alias("payload_parses"),
        F.size("events").alias("raw_n_events"),
        F.size("p_dict").alias("raw_n_players"),
        "start_date",
        "match_date",
        "home_team_id",
        "home_team_name",
        "away_team_id",
        "away_team_name",
        F.when(F.col("reason").isNull(), F.size("events")).alias("n_events"),
        "title",
        "html",
        F.when(F.col("reason").isNotNull(), F.col("content")).alias("content"),
        F.when(F.col("reason").isNull(), F.col("events")).alias("events"),
        F.when(F.col("reason").isNull(), F.col("p_dict")).alias("p_dict"),
    )


def flatten_events(valid_pages: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One typed row per event of each valid page, names resolved, qualifiers as sorted JSON text.

    Also returns ``q_names`` and ``q_values`` (final qualifier names and
    values, in list order) for the long and wide qualifier forms, and any
    page columns named in ``keep``.
    """
    exploded = valid_pages.select(
        *keep,
        "match_id",
        "match_date",
        "home_team_id",
        "home_team_name",
        "away_team_id",
        "away_team_name",
        "p_dict",
        F.posexplode("events").alias("event_idx", "e"),
    )
    rows = exploded.select(
        *keep,
        "match_id",
        F.col("event_idx").cast("int").alias("event_idx"),
        "match_date",
        F.expr(as_type("e.playerId", "bigint")).alias("player_id"),
        F.expr(_player_name_sql("e")).alias("player_name"),
        F.expr(as_type("e.type.displayName", "string")).alias("event_type"),
        F.expr(as_type("e.type.value", "int")).alias("event_value"),
        F.expr(as_type("e.outcomeType.displayName", "string")).alias("outcome"),
        F.expr(as_type("e.minute", "int")).alias("minuto"),
        F.expr(as_type("e.second", "double")).alias("secondo"),
        F.expr(as_type("e.teamId", "int")).alias("team_id"),
        F.expr(_team_name_sql("e")).alias("team_name"),
        F.expr(as_type("e.x", "double")).alias("start_x"),
        F.expr(as_type("e.y", "double")).alias("start_y"),
        F.expr(as_type("e.endX", "double")).alias("end_x"),
        F.expr(as_type("e.endY", "double")).alias("end_y"),
        F.expr(raw_names_sql("e.qualifiers")).alias("_raw_names"),
        F.expr(values_sql("e.qualifiers")).alias("q_values"),
    )
    named = rows.withColumn("q_names", F.expr(final_names_sql("_raw_names"))).drop("_raw_names")
    return named.withColumn("qualifiers", sorted_object_json(F.col("q_names"), F.col("q_values")))
