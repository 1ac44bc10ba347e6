"""Reading saved pages from a folder tree of files, in the shape of the saved-pages table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_saved_pages(spark: SparkSession, folder: str, pattern: str = "*.html") -> DataFrame:
    """Every file matching ``pattern`` under ``folder`` (recursively) as (path, modified_at, size_bytes, content).

    File paths keep their URI form. Spark's recursive listing skips names
    starting with ``_`` or ``.``, so an inbox named like ``_inbox`` must be
    passed as its own root.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(folder)
    )
    return raw.select(
        "path",
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )
