"""The older wide event table: one STRING column per qualifier name.

Columns are ``q_`` plus the qualifier name in snake_case, a repeat suffix
kept (PassEndX -> q_pass_end_x, Zone_1 -> q_zone_1). Files may differ in
their qualifier columns, so the table is always read with schema merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.functions.qualifiers import sorted_object_json
from pitchlog.functions.text import qualifier_column_name, qualifier_name_of_column
from pitchlog.schemas import FIXED_EVENT_COLUMNS, WIDE_FIXED_TYPES
from pitchlog.sources.tables import read_parquet_or_empty


class QualifierNameClash(ValueError):
    """Two qualifier names map to the same wide column (they differ only by case)."""


def qualifier_columns(df: DataFrame) -> list[str]:
    """The qualifier columns (q_...) of a wide DataFrame."""
    return [c for c in df.columns if c.startswith("q_")]


def read_wide(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """All existing wide files under ``paths``, schemas merged; None when none exists."""
    present = [p for p in paths if read_parquet_or_empty(spark, p, None, mergeSchema="true") is not None]
    if not present:
        return None
    return spark.read.option("mergeSchema", "true").parquet(*present)


def wide_to_compact(wide: DataFrame) -> DataFrame:
    """Compact rows of a wide table: fixed columns typed as the compact table, qualifiers folded to JSON text.

    Every non-null qualifier column becomes one key of the object; keys are
    sorted and the text has no white space; an event without any gives {}.
    """
    qcols = qualifier_columns(wide)
    names = F.array(*[F.lit(qualifier_name_of_column(c)) for c in qcols]) if qcols else F.array().cast("array<string>")
    values = F.array(*[F.col(f"`{c}`").cast("string") for c in qcols]) if qcols else F.array().cast("array<string>")
    pairs = F.filter(F.arrays_zip(names.alias("k"), values.alias("v")), lambda p: p["v"].isNotNull())
    fixed = [
        F.col("match_id").cast("int").alias("match_id"),
        F.col("match_date").cast("date").alias("match_date"),
        F.col("player_id").cast("bigint").alias("player_id"),
        "player_name",
        "event_type",
        F.col("event_value").cast("int").alias("event_value"),
        "outcome",
        F.col("minuto").cast("int").alias("minuto"),
        F.col("secondo").cast("double").alias("secondo"),
        F.col("team_id").cast("int").alias("team_id"),
        "team_name",
        F.col("start_x").cast("double").alias("start_x"),
        F.col("start_y").cast("double").alias("start_y"),
        F.col("end_x").cast("double").alias("end_x"),
        F.col("end_y").cast("double").alias("end_y"),
    ]
    extra = ["event_idx"] if "event_idx" in wide.columns else []
    with_pairs = wide.select(*extra, *fixed, pairs.alias("_pairs"))
    return with_pairs.select(
        *extra,
        *FIXED_EVENT_COLUMNS,
        sorted_object_json(F.col("_pairs.k"), F.col("_pairs.v")).alias("qualifiers"),
    )


def wide_columns_for(names: list[str], stored: tuple[str, ...] = ()) -> dict[str, str]:
    """Column name per qualifier name; raises when two names differ only by case or land on one column.

    ``stored`` holds the qualifier columns that the table already has.
    """
    by_lower = {qualifier_name_of_column(c).lower(): c for c in stored}
    for name in names:
        column = by_lower.get(name.lower())
        if column not in (None, qualifier_column_name(name)):
            raise QualifierNameClash(f"qualifier name {name!r} differs only by case from that of stored column {column!r}")
    by_lower = {}
    for name in sorted(names):
        other = by_lower.setdefault(name.lower(), name)
        if other != name:
            raise QualifierNameClash(f"qualifier names {other!r} and {name!r} differ only by case")
    by_column: dict[str, str] = {}
    for name in sorted(names):
        col = qualifier_column_name(name)
        if col in by_column and by_column[col] != name:
            raise QualifierNameClash(f"qualifier names {by_column[col]!r} and {name!r} both map to column {col!r}")
        by_column[col] = name
    return {name: col for col, name in by_column.items()}


def compact_to_wide(events: DataFrame, names: list[str], stored: tuple[str, ...] = ()) -> DataFrame:
    """Wide rows from flattened events (with q_names / q_values): fixed columns in the wide table's types,
    the event position, and one column per qualifier name, in sorted column order."""
    mapping = wide_columns_for(names, stored)
    qmap = F.map_from_arrays("q_names", "q_values")
    fixed = [F.col(c).cast(WIDE_FIXED_TYPES[c]).alias(c) for c in FIXED_EVENT_COLUMNS]
    qcols = [F.try_element_at(qmap, F.lit(name)).alias(col) for name, col in sorted(mapping.items(), key=lambda kv: kv[1])]
    return events.select(*fixed, "event_idx", *qcols)
