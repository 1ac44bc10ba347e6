"""Collecting the names that become columns (qualifier names) to the driver, which lays out the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame


def collect_vocabulary(values: DataFrame) -> list[str]:
    """Sorted distinct non-null values of a one-column DataFrame."""
    distinct = values.where(values[values.columns[0]].isNotNull()).distinct()
    return sorted(r[0] for r in distinct.collect())
