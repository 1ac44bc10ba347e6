"""Copying the compact event table to and from a relational database over JDBC.

The database must be reachable from every executor. Writes append in
batches, each match written by one task, and leave ``id`` to the database
(a serial key). Reads split the table into parallel ranges of match id;
Spark's first and last ranges are open-ended, so rows outside the bounds,
and rows with a null match id, are still read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.schemas import EXPORTED_EVENT_COLUMNS

# Rows sent per JDBC batch insert.
INSERT_BATCH_ROWS = 1000


def export_events_jdbc(events: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_rows: int = INSERT_BATCH_ROWS) -> None:
    """Append compact rows (every column but id; qualifiers stay JSON text) to a database table.

    For a PostgreSQL ``jsonb`` column pass ``stringtype=unspecified`` in the
    connection properties so text binds to it.
    """
    columns = [c for c in EXPORTED_EVENT_COLUMNS if c != "id"]
    (
        events.select(*columns)
        .repartition("match_id")
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_rows))
        .options(**(properties or {}))
        .mode("append")
        .save()
    )


def match_id_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest match id, computed by the database."""
    row = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN(match_id) AS lo, MAX(match_id) AS hi FROM {table}")
        .options(**(properties or {}))
        .load()
        .first()
    )
    return (int(row["lo"]), int(row["hi"])) if row and row["lo"] is not None else (0, 0)


def read_events_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    n_ranges: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """The stored event table read in ``n_ranges`` parallel ranges of match id."""
    lo, hi = bounds if bounds is not None else match_id_bounds(spark, url, table, properties)
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "match_id")
        .option("lowerBound", str(lo))
        .option("upperBound", str(max(hi, lo + 1)))
        .option("numPartitions", str(max(1, n_ranges)))
        .options(**(properties or {}))
        .load()
    )
    return df.select(*[F.col(c) for c in df.columns])
