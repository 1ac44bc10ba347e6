"""Words of a text: maximal runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; a null or blank text has none."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE)).otherwise(F.array().cast("array<string>"))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body and its lambdas use it."""
    return F.transform(F.array(value), body)[0]
