"""Session helpers: building a session and finding a folder for job output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "pitchlog",
    driver_memory: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, no web UI.

    ``driver_memory`` matters in local mode, where the driver runs every
    task; it only takes effect when no session is running yet.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables.

    This is the session's checkpoint directory, which on a cluster names a
    folder every executor can reach. Only a local-mode session without one
    gets a fresh folder of its own, registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running pitchlog jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="pitchlog-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A path for one run's output under the work root; nothing exists there yet."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


# Folders that ``saved`` made within the innermost ``temporary_tables`` block.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, every table that ``saved`` wrote within it.

    What the block returns must be ``written`` by then; only tables made by
    this very block are touched.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def written(frame: DataFrame, label: str) -> DataFrame:
    """The frame written once under the work root and read back.

    Unlike a cached frame it frees its memory, and later queries on the same
    input never meet an old result.
    """
    path = new_run_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


# Spark decodes up to 4,096 rows of a Parquet row group at once. Pages, which take about a megabyte
# each as text or parsed, are therefore stored in groups of few rows.
PAGES_PER_ROW_GROUP = 16


def page_writer(pages: DataFrame) -> DataFrameWriter:
    """A writer for a Parquet table whose rows hold whole pages, so that a task reads back few of them at a time."""
    return pages.write.option("parquet.block.row.count.limit", PAGES_PER_ROW_GROUP)


def saved(frame: DataFrame, label: str, whole_pages: bool = False) -> DataFrame:
    """As ``written``, for a table that the ``temporary_tables`` block around it, if any, removes at its end.

    ``whole_pages`` tells that each row holds a page's text or its parsed events.
    """
    path = new_run_dir(frame.sparkSession, label)
    if (made := _temporary.get()) is not None:
        made.append(path)
    (page_writer(frame) if whole_pages else frame.write).parquet(path)
    return frame.sparkSession.read.parquet(path)
