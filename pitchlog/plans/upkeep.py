"""Upkeep of the event tables: repair after double loads, and qualifiers with a column of their own."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlog.functions.qualifiers import mark_numbers, object_map, unmark_numbers
from pitchlog.functions.text import qualifier_column_name, qualifier_name_of_column
from pitchlog.plans.stored import NON_ID_COLUMNS, distinct_events, wide_column_fill
from pitchlog.schemas import EXPORTED_EVENT_COLUMNS
from pitchlog.session import saved, written
from pitchlog.sources import tables


# Sorting and comparing so many events takes a task about half a gigabyte.
EVENTS_PER_TASK = 400_000


def dealt_by_match(events: DataFrame, events_per_task: int) -> DataFrame:
    """The events dealt out by match, over more tasks than usual where a task would get too many of them."""
    usual = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = -(-events.count() // events_per_task)
    return events.repartition(needed, "match_id") if needed > usual else events.repartition("match_id")


def repair_events(events: DataFrame, events_per_task: int = EVENTS_PER_TASK) -> DataFrame:
    """The stored events with lost match dates restored and each event kept once.

    A null date becomes the match's latest date. Of rows equal in all but id
    the smallest id stays; a row without qualifiers goes if the same event is
    stored with them. Repairing the result again changes nothing.

    Events are dealt out by match once, which serves every step.
    """
    events = dealt_by_match(events, events_per_task)
    dates = events.groupBy("match_id").agg(F.max("match_date").alias("_date"))
    dated = events.join(dates, "match_id", "left").withColumn("match_date", F.coalesce("match_date", "_date"))
    same_event = Window.partitionBy(*[c for c in NON_ID_COLUMNS if c != "qualifiers"])
    counted = distinct_events(dated).withColumn("_complete", F.count("qualifiers").over(same_event))
    return counted.where("qualifiers IS NOT NULL OR _complete = 0").select(*EXPORTED_EVENT_COLUMNS)


def repair_event_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored event table repaired after double loads, written beside the old one and read back."""
    return saved(repair_events(tables.match_events(spark, tables_dir)), "repaired-events")


def qualifier_column_promotion(
    wide: DataFrame, runs: DataFrame, min_fill: float = 0.01, min_read_share: float = 0.05
) -> DataFrame:
    """Each wide qualifier column with its fill and the share of job runs that read it; promoted if both suffice.

    A run counts once for a name, spelt exactly so. Without any run the share is null and nothing is promoted.
    """
    fill = wide_column_fill(wide)
    column_names = [(c, qualifier_name_of_column(c)) for c in wide.columns if c.startswith("q_")]
    named = fill.withColumnRenamed("name", "column").join(
        F.broadcast(wide.sparkSession.createDataFrame(column_names, "column string, name string")), "column"
    )
    read = runs.select(F.explode(F.array_distinct("qualifiers")).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    n_runs = F.coalesce("n", F.lit(0)).cast("long")
    shares = named.join(read, "name", "left").select(
        "name", "fill", n_runs.alias("n_runs"), F.try_divide(n_runs, F.lit(runs.count())).alias("read_share")
    )
    promote = (F.col("fill") >= min_fill) & (F.col("read_share") >= min_read_share)
    return shares.withColumn("promote", F.coalesce(promote, F.lit(False)))


def qualifier_column_promotion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which wide qualifier columns are full enough and read often enough to deserve their own column."""
    runs = spark.read.parquet(tables.table_path(tables_dir, "job_runs"))
    return qualifier_column_promotion(tables.wide_events(spark, tables_dir), runs)


# The qualifier that the shipped short-pass query filters on has its own column whatever the log of runs says.
ALWAYS_PROMOTED = ("PassLength",)


def with_qualifier_columns(events: DataFrame, names: Iterable[str]) -> DataFrame:
    """The events with one text column per qualifier name beside the JSON text, named as in the wide table.

    A column holds the text of a JSON string or the JSON text of any other
    value; it is null where the key is absent or its value is null.
    """
    qualifiers = object_map(mark_numbers(F.col("qualifiers")))
    columns = {qualifier_column_name(name): unmark_numbers(F.try_element_at("_qualifiers", F.lit(name))) for name in sorted(names)}
    # The map sits in a generator, so that it is parsed once and not once per column.
    return events.select("*", F.explode(F.array(qualifiers)).alias("_qualifiers")).withColumns(columns).drop("_qualifiers")


def promoted_names(wide: DataFrame, runs: DataFrame) -> list[str]:
    """The qualifiers to store as columns; at most one for each column of the wide table."""
    promoted = qualifier_column_promotion(wide, runs).where("promote").select("name").collect()
    return sorted({*ALWAYS_PROMOTED, *(row["name"] for row in promoted)})


def promote_qualifier_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table written anew with often-read qualifiers as columns; returns their values as read back."""
    runs = spark.read.parquet(tables.table_path(tables_dir, "job_runs"))
    names = promoted_names(tables.wide_events(spark, tables_dir), runs)
    events = written(with_qualifier_columns(tables.match_events(spark, tables_dir), names), "events-with-qualifier-columns")
    pairs = F.array(*[F.struct(F.lit(name).alias("name"), F.col(qualifier_column_name(name)).alias("value")) for name in names])
    return events.select("id", F.inline(pairs)).where("value IS NOT NULL")
