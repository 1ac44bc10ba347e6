"""What the events about to be loaded have that the stored ones lack, and the other way round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.functions.qualifiers import object_map
from pitchlog.plans.loads import load_pages_compact_job
from pitchlog.plans.stored import distinct_events
from pitchlog.schemas import EXPORTED_EVENT_COLUMNS
from pitchlog.session import written
from pitchlog.sources import tables

_ANY_EVENT = "event"


def _feature_counts(events: DataFrame) -> DataFrame:
    """(kind, name, n): how many events have each feature, with one row of kind ``event`` for all of them."""

    def feature(kind: str, name):
        return F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name"))

    single = [feature(_ANY_EVENT, F.lit("")), F.when(F.col("event_type").isNotNull(), feature("event_type", F.col("event_type")))]
    single += [F.when(F.col(c).isNull(), feature("missing", F.lit(c))) for c in EXPORTED_EVENT_COLUMNS]
    keys = F.coalesce(F.array_distinct(F.map_keys(object_map(F.col("qualifiers")))), F.array().cast("array<string>"))
    features = F.concat(F.array_compact(F.array(*single)), F.transform(keys, lambda k: feature("qualifier", k)))
    return events.select(F.inline(features)).groupBy("kind", "name").agg(F.count("*").alias("n"))


def source_drift(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Event types, qualifier names and null columns, with their counts and shares among new and stored events.

    A feature that one side lacks counts 0 there; a side without events has null shares. Repeated stored
    loads should be removed first. The counts, one row per feature, are written once.
    """
    sides = [_feature_counts(side).withColumn("new", F.lit(is_new)) for side, is_new in ((new, True), (stored, False))]
    counts = sides[0].unionByName(sides[1]).groupBy("kind", "name").agg(
        *(F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).alias(name) for name, which in (("n_new", F.col("new")), ("n_stored", ~F.col("new"))))
    )
    counts = written(counts, "source-drift")
    events = counts.where(F.col("kind") == _ANY_EVENT).first()
    shares = [
        F.try_divide(F.col(f"n_{side}").cast("double"), F.lit(float(events[f"n_{side}"] if events else 0))).alias(f"share_{side}")
        for side in ("new", "stored")
    ]
    return counts.where(F.col("kind") != _ANY_EVENT).select("kind", "name", "n_new", "n_stored", *shares)


def source_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the events a load would add differ from the stored ones: a sign that the source changed its pages."""
    return source_drift(load_pages_compact_job(spark, tables_dir), distinct_events(tables.match_events(spark, tables_dir)))
