"""SQL fragments that inspect VARIANT values parsed from page JSON.

An absent key reads as SQL NULL and an explicit JSON null as a VARIANT null.
The JSON type of a value is read with ``schema_of_variant``.
"""

from __future__ import annotations

_INTS = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"
_FLOATS = "('DOUBLE', 'FLOAT')"


def present(v: str) -> str:
    """The key exists, whatever its value (null included)."""
    return f"({v} IS NOT NULL)"


def given(v: str) -> str:
    """The key exists and is not JSON null."""
    return f"({v} IS NOT NULL AND NOT is_variant_null({v}))"


def is_int(v: str) -> str:
    """The value is a JSON integer."""
    return f"(schema_of_variant({v}) IN {_INTS})"


def is_str(v: str) -> str:
    """The value is a JSON string."""
    return f"(schema_of_variant({v}) = 'STRING')"


def int_or_null(v: str) -> str:
    """Absent, JSON null or an integer."""
    return f"coalesce(schema_of_variant({v}) IN {_INTS[:-1]}, 'VOID'), true)"


def num_or_null(v: str) -> str:
    """Absent, JSON null or any JSON number."""
    return (
        f"coalesce(schema_of_variant({v}) IN {_INTS[:-1]}, 'VOID', 'DOUBLE', 'FLOAT') "
        f"OR schema_of_variant({v}) LIKE 'DECIMAL%', true)"
    )


def str_or_null(v: str) -> str:
    """Absent, JSON null or a JSON string."""
    return f"coalesce(schema_of_variant({v}) IN ('STRING', 'VOID'), true)"


def scalar_or_null(v: str) -> str:
    """Absent or any JSON value that is not an object or an array."""
    return f"coalesce(NOT (schema_of_variant({v}) LIKE 'OBJECT%' OR schema_of_variant({v}) LIKE 'ARRAY%'), true)"


def as_type(v: str, sql_type: str) -> str:
    """The value cast to a SQL type, null when absent, JSON null or not castable."""
    return f"try_variant_get({v}, '$', '{sql_type}')"
