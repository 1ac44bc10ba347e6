"""Loading the inbox as a restartable stream.

Each micro-batch is loaded exactly like a folder in batch mode, against the
store as earlier batches left it, so a match loads once, from the first
batch that holds a valid page of it. Progress lives in the stream's
checkpoint; a small commit log of finished epochs makes a replayed epoch a
no-op, and the store's skip rule makes a half-finished one safe to redo.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlog.plans.loads import load_compact
from pitchlog.sources.store import CompactStore
from pitchlog.sources.tables import read_parquet_or_empty


@dataclass
class InboxPaths:
    """Folders one inbox stream writes: reports, rejects, its commit log and its checkpoint."""

    status: str
    rejects: str
    commits: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "InboxPaths":
        root = root.rstrip("/")
        return cls(f"{root}/page_status", f"{root}/rejects", f"{root}/commits", f"{root}/checkpoints/inbox")


def _epoch_done(spark: SparkSession, commits: str, epoch_id: int) -> bool:
    done = read_parquet_or_empty(spark, commits, spark.createDataFrame([], "epoch BIGINT").schema)
    return done.where(F.col("epoch") == epoch_id).limit(1).count() > 0


def load_inbox_batch(store: CompactStore, paths: InboxPaths):
    """The foreachBatch body: load one micro-batch of pages into the store."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if _epoch_done(spark, paths.commits, epoch_id):
            return
        pages = batch.select("path", "modified_at", "size_bytes", "content")
        load_compact(pages, store, paths.status, paths.rejects)
        spark.createDataFrame([(epoch_id,)], "epoch BIGINT").write.mode("append").parquet(paths.commits)

    return process


def run_inbox_stream(pages_stream: DataFrame, store: CompactStore, paths: InboxPaths, available_now: bool = True):
    """Start the inbox load; with ``available_now`` it processes what is there, then stops."""
    writer = pages_stream.writeStream.foreachBatch(load_inbox_batch(store, paths)).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


COUNTS_SCHEMA = T.StructType(
    [T.StructField("status", T.StringType()), T.StructField("n_pages", T.LongType()), T.StructField("epoch", T.LongType())]
)


def latest_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The newest snapshot of the running status counts."""
    snapshots = read_parquet_or_empty(spark, counts_path, COUNTS_SCHEMA)
    newest = snapshots.agg(F.max("epoch")).first()[0]
    return snapshots.where(F.col("epoch") == F.lit(newest)).select("status", "n_pages")


def status_counts_stream(spark: SparkSession, status_path: str, counts_path: str, checkpoint: str, status_schema):
    """Running page counts per status over the status report as it grows.

    Each file name counts once (its first report), kept in the stream's
    state. After every batch the complete counts are appended to
    ``counts_path`` as one snapshot tagged with the batch's epoch (an epoch
    already written is not written again); ``latest_counts`` reads the
    newest snapshot.
    """
    reports = spark.readStream.schema(status_schema).parquet(status_path)
    counts = reports.dropDuplicates(["file_name"]).groupBy("status").agg(F.count(F.lit(1)).alias("n_pages"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        known = read_parquet_or_empty(batch.sparkSession, counts_path, COUNTS_SCHEMA)
        if known.where(F.col("epoch") == epoch_id).limit(1).count() == 0:
            batch.select("status", "n_pages", F.lit(epoch_id).cast("long").alias("epoch")).write.mode("append").parquet(counts_path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

