"""Saved match pages: listing, de-duplication by file name and page selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.operators.payload import decode_html, read_match_ids
from pitchlog.session import saved


def list_html_files(pages: DataFrame) -> DataFrame:
    """The .html files of non-zero size, with their base name; page content is not read."""
    return (
        pages.select("path", "modified_at", "size_bytes")
        .filter(F.col("path").endswith(".html") & (F.col("size_bytes") > 0))
        .withColumn("file_name", F.substring_index("path", "/", -1))
    )


def scan_match_files(pages: DataFrame) -> DataFrame:
    """Each listed page read whole as text; html is null when the bytes are not valid UTF-8."""
    return (
        pages.filter(F.col("path").endswith(".html") & (F.col("size_bytes") > 0))
        .select(
            "path",
            F.substring_index("path", "/", -1).alias("file_name"),
            "modified_at",
            decode_html(F.col("content")).alias("html"),
        )
    )


def dedup_pages_by_name(listing: DataFrame) -> DataFrame:
    """One row per file name: the smallest path (binary order) and the number of copies.

    A plain aggregation, so a name with very many copies is combined map-side
    before the shuffle.
    """
    return listing.groupBy("file_name").agg(F.min("path").alias("path"), F.count(F.lit(1)).alias("n_copies"))


def pages_to_load(pages: DataFrame) -> DataFrame:
    """The pages a load considers: listed .html files, the smallest path per file name, with content."""
    return pages_at(pages, dedup_pages_by_name(list_html_files(pages)))


def pages_at(pages: DataFrame, paths: DataFrame) -> DataFrame:
    """The pages whose path is among ``paths``, with content and file name."""
    kept = spread(pages.select("path", "modified_at", "content")).join(paths.select("path"), "path", "left_semi")
    return kept.withColumn("file_name", F.substring_index("path", "/", -1))


def listed_match_ids(pages: DataFrame) -> DataFrame:
    """(path, file_name, match_id) of every listed page, read without parsing events."""
    listed = pages.filter(F.col("path").endswith(".html") & (F.col("size_bytes") > 0))
    return saved(read_match_ids(listed.withColumn("file_name", F.substring_index("path", "/", -1))), "match-ids")


def considered_match_ids(pages: DataFrame) -> DataFrame:
    """The rows of ``listed_match_ids`` for the pages a load considers: the smallest path per file name."""
    ids = listed_match_ids(pages)
    return ids.join(dedup_pages_by_name(ids).select("path"), "path", "left_semi")


# Splits per core when page rows are spread: pages differ in size by orders of
# magnitude, so a few splits per core keep one large page from setting the pace.
SPLITS_PER_CORE = 4


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster when the scan produced fewer splits than it has cores.

    Large page tables arrive in many files and are left as they are; a scan
    of a few big row groups would otherwise parse all pages in one task.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= (min_partitions or cores):
        return df
    return df.repartition(min_partitions or cores * SPLITS_PER_CORE)
