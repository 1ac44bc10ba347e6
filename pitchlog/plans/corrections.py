"""Corrections: saved pages that now tell something else than the stored table, and bringing the table up to date.

A load never updates a stored match, so corrections that the source makes later
go unnoticed. Two events are equal when all their columns are, with qualifiers
compared as JSON objects; what differs is found by grouping the events of both
sides together, so nothing is joined pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.operators.ingest import first_valid_page_per_match
from pitchlog.operators.joins import stored_among
from pitchlog.operators.ordering import exclusive_running_sum
from pitchlog.operators.pages import considered_match_ids, listed_match_ids, pages_at
from pitchlog.operators.payload import flatten_events, parse_pages
from pitchlog.schemas import EXPORTED_EVENT_COLUMNS, FIXED_EVENT_COLUMNS
from pitchlog.session import saved, temporary_tables, written
from pitchlog.sources import tables

_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _number_text(text: Column) -> Column:
    """A plain decimal number without needless zeros: 01.50 is 1.5, and -0.0 is 0."""
    short = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.regexp_replace(F.regexp_replace(short, r"^(-?)0+(?=[0-9])", "$1"), "^-0$", "0")


def comparable_qualifiers(text: Column) -> Column:
    """A text that is equal for equal qualifier objects, whatever their key order and white space.

    Values that are plain decimal numbers are equal by value, quoted or not.
    Text that is no JSON object equals only itself.
    """

    def value(v: Column) -> Column:
        kind, plain = F.schema_of_variant(v), F.try_variant_get(v, "$", "string")
        return (
            F.when(F.regexp_like(plain, F.lit(_PLAIN_NUMBER)), F.concat(F.lit("n"), _number_text(plain)))
            .when(kind == "STRING", F.concat(F.lit("s"), plain))
            .otherwise(F.concat(F.lit("j"), F.coalesce(F.to_json(v), F.lit("null"))))
        )

    entries = F.transform(F.map_entries(F.from_json(text, "MAP<STRING, VARIANT>")), lambda e: F.struct(e["key"].alias("k"), value(e["value"]).alias("v")))
    return F.coalesce(F.to_json(F.array_sort(entries)), text)


def _comparable(events: DataFrame) -> DataFrame:
    """The columns two events must share to be equal."""
    columns = [F.col(c).cast("bigint").alias(c) if c == "player_id" else c for c in FIXED_EVENT_COLUMNS]
    return events.select(*columns, comparable_qualifiers(F.col("qualifiers")).alias("qualifiers"))


def compare_events(page_events: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Per match on both sides: its events on each, and those without an equal on the other; repeats count once."""
    matches = saved(page_events.select("match_id").distinct(), "page-matches")
    stored = stored_events.join(matches, "match_id", "left_semi")
    both = _comparable(page_events).withColumn("page", F.lit(True)).unionByName(_comparable(stored).withColumn("page", F.lit(False)))
    equal = both.groupBy(*FIXED_EVENT_COLUMNS, "qualifiers").agg(F.max("page").alias("on_page"), F.min("page").alias("page_only"))
    counts = equal.groupBy("match_id").agg(
        F.count_if("on_page").alias("n_page"),
        F.count_if(~F.col("page_only")).alias("n_stored"),
        F.count_if("page_only").alias("n_page_only"),
        F.count_if(~F.col("on_page")).alias("n_stored_only"),
    )
    return counts.where("n_page > 0 AND n_stored > 0")


def _pages_of_stored_matches(pages: DataFrame, ids: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid parsed pages of stored matches, among the pages in ``ids``; no others are parsed."""
    known = ids.join(stored_among(stored, ids, "match_id").distinct(), "match_id", "left_semi")
    parsed = parse_pages(pages_at(pages, saved(known.select("path"), "pages-to-compare")))
    return saved(parsed.where("reason IS NULL"), "parsed-pages", whole_pages=True)


def compare_pages_with_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored match with a saved page: how many events each side has, and has alone."""
    pages, stored = tables.match_pages(spark, tables_dir), tables.match_events(spark, tables_dir)
    with temporary_tables(spark):
        kept = first_valid_page_per_match(_pages_of_stored_matches(pages, considered_match_ids(pages), stored))
        return written(compare_events(flatten_events(kept), stored), "corrections")


def refresh_events(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored events with every match replaced whose newest valid page tells something else.

    All rows of such a match go, repeats included, and its page's events come
    in, numbered after the largest stored id. Other rows stay as they are, and
    refreshing the result again changes nothing.
    """
    valid = _pages_of_stored_matches(pages, listed_match_ids(pages), stored)
    newest = valid.groupBy("match_id").agg(F.min_by("path", F.struct(-F.unix_micros("modified_at"), "path")).alias("path"))
    chosen = valid.join(newest, ["match_id", "path"], "left_semi")
    compared = compare_events(flatten_events(chosen), stored)
    changed = saved(compared.where("n_page_only + n_stored_only > 0").select("match_id"), "changed-matches")
    largest = stored.agg(F.max("id")).first()[0] or 0
    replaced = exclusive_running_sum(chosen.join(changed, "match_id", "left_semi"), "match_id", "n_events")
    new = flatten_events(replaced, keep=["offset"]).withColumn("id", F.lit(largest) + F.col("offset") + F.col("event_idx") + 1)
    kept = stored.join(changed, "match_id", "left_anti").withColumn("player_id", F.col("player_id").cast("bigint"))
    return kept.select(*EXPORTED_EVENT_COLUMNS).unionByName(new.select(*EXPORTED_EVENT_COLUMNS))


def refresh_stored_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored event table brought up to date with the newest saved pages, written beside the old one."""
    with temporary_tables(spark):
        return written(refresh_events(tables.match_pages(spark, tables_dir), tables.match_events(spark, tables_dir)), "refreshed-events")
