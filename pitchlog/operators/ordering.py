"""Running offsets over a global order without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 10_000


def exclusive_running_sum(df: DataFrame, order_col: str, weight_col: str, out_col: str = "offset") -> DataFrame:
    """Add ``out_col``: the sum of ``weight_col`` over all rows with a smaller ``order_col``.

    ``order_col`` is an integer that identifies a row. Rows fall into fixed
    buckets of its values, so a row's bucket is the same whenever it is
    computed: bucket totals give each bucket its starting offset, and rows add
    their running sum within the bucket. No task holds more than one bucket of
    rows, or one total per bucket.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / BUCKET_WIDTH))
    earlier = lambda window: F.coalesce(F.sum(window[0]).over(window[1].rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = bucketed.groupBy("_bucket").agg(F.sum(weight_col).alias("_total"))
    starts = totals.select("_bucket", earlier(("_total", Window.orderBy("_bucket"))).alias("_start"))
    within = earlier((weight_col, Window.partitionBy("_bucket").orderBy(order_col)))
    return (
        bucketed.withColumn("_local", within)
        .join(starts, "_bucket")
        .withColumn(out_col, (F.col("_start") + F.col("_local")).cast("long"))
        .drop("_bucket", "_start", "_local")
    )
