"""Reading the stored tables of a tables folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitchlog.schemas import CALENDAR_PAGES_SCHEMA, EXPORTED_EVENT_SCHEMA, MATCH_PAGES_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table named ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream can watch for a table, whether it is one Parquet file or a folder of them.

    File streams need a folder or a glob; the glob form covers both layouts.
    """
    return table_path(tables_dir, name) + "*"


def _missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    return bool(cond) and cond() == "PATH_NOT_FOUND"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame | None:
    """A Parquet table read with a declared schema; an absent path reads as empty.

    Any other error (unreadable files, schema conflicts) is raised. Without a
    declared schema an absent path returns None.
    """
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if not _missing(err):
            raise
        return spark.createDataFrame([], schema) if schema is not None else None


def match_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved match pages table, with its declared schema."""
    return spark.read.schema(MATCH_PAGES_SCHEMA).parquet(table_path(tables_dir, "match_pages"))


def calendar_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved calendar pages table, with its declared schema."""
    return spark.read.schema(CALENDAR_PAGES_SCHEMA).parquet(table_path(tables_dir, "calendar_pages"))


def match_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored compact event table as exported: player ids as doubles, qualifiers as JSON text."""
    return read_parquet_or_empty(spark, table_path(tables_dir, "match_events"), EXPORTED_EVENT_SCHEMA)


def wide_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older wide event table; later files may add qualifier columns, so schemas are merged."""
    return spark.read.option("mergeSchema", "true").parquet(table_path(tables_dir, "wide_events"))
