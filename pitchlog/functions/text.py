"""Text cleaning for page titles, HTML attributes and player names."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five basic HTML entities, decoded in one pass (&amp; last, so "&amp;lt;" stays "&lt;").
_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]

# Characters not allowed in a saved page's file name: \ / : " * ? < > |
FORBIDDEN_FILE_CHARS_REGEX = r'[\\/:"*?<>|]+'

TITLE_MAX_CHARS = 180


def decode_basic_entities(col: Column) -> Column:
    """Decode &lt; &gt; &quot; &#39; and &amp; in one pass."""
    for entity, char in _ENTITIES:
        col = F.replace(col, F.lit(entity), F.lit(char))
    return col


def first_title(html: Column) -> Column:
    """Text of the first <title> element, entities decoded; empty when there is none."""
    raw = F.regexp_extract(html, r"(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>", 1)
    return decode_basic_entities(F.coalesce(raw, F.lit("")))


def clean_title(title: Column) -> Column:
    """Forbidden runs become " - ", white space runs one space, ends stripped, cut to 180 characters."""
    t = F.regexp_replace(title, FORBIDDEN_FILE_CHARS_REGEX, " - ")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    t = F.trim(t)
    return F.substring(t, 1, TITLE_MAX_CHARS)


def page_file_name(match_id: Column, title: Column) -> Column:
    """'<match id> - <cleaned title>.html'."""
    return F.concat(match_id.cast("string"), F.lit(" - "), clean_title(title), F.lit(".html"))


def normalize_name(name: str | None) -> str | None:
    """NFC, case folding, trimmed, inner white space runs collapsed to one space."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


# Ship this module's helpers to Python workers with the task, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def normalize_name_udf(names: pd.Series) -> pd.Series:
    """Vectorised normalize_name over a column of names."""
    return names.map(normalize_name, na_action="ignore")


_SNAKE_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def qualifier_column_name(name: str) -> str:
    """Wide-table column of a qualifier: q_ + snake_case, a repeat suffix kept (Zone_1 -> q_zone_1)."""
    return "q_" + _SNAKE_BOUNDARY.sub("_", name).lower()


def qualifier_name_of_column(column: str) -> str:
    """Inverse of qualifier_column_name: q_pass_end_x -> PassEndX, q_zone_1 -> Zone_1."""
    words = [w for w in column[2:].split("_") if w != ""]
    suffix = ""
    if len(words) > 1 and words[-1].isdigit():
        suffix = "_" + words.pop()
    return "".join(w[:1].upper() + w[1:] for w in words) + suffix
