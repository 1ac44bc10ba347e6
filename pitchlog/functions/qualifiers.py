"""Qualifier naming and the JSON text form of qualifier objects.

A qualifier list may repeat a name. Each qualifier, in list order, takes its
name if the event has not used it yet, otherwise the first of name_1,
name_2, ... not yet used. So A, A, A gives A, A_1, A_2 and A, A, A_1 gives
A, A_1, A_1_1. The rule is a left fold over the list, evaluated in the JVM
with ``aggregate``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlog.functions.variant import as_type


def raw_names_sql(qualifiers: str) -> str:
    """ARRAY<STRING> of the qualifiers' display names, in list order."""
    return f"transform(coalesce({qualifiers}, array()), q -> {as_type('q.type.displayName', 'string')})"


def final_names_sql(names: str) -> str:
    """Final names for an ARRAY<STRING> of display names (see the module docstring)."""
    free = (
        "element_at(filter(transform(sequence(1, size(acc) + 1), k -> concat(n, '_', k)), "
        "c -> NOT array_contains(acc, c)), 1)"
    )
    fold = (
        f"aggregate({names}, cast(array() AS ARRAY<STRING>), "
        f"(acc, n) -> array_append(acc, CASE WHEN array_contains(acc, n) THEN {free} ELSE n END))"
    )
    # Most events repeat no name; their names are final as they are, so the fold runs only when needed.
    return f"CASE WHEN size(array_distinct({names})) = size({names}) THEN {names} ELSE {fold} END"


def values_sql(qualifiers: str) -> str:
    """ARRAY<STRING> of qualifier values: the value's text, 'Yes' when absent or null."""
    return f"transform(coalesce({qualifiers}, array()), q -> coalesce({as_type('q.value', 'string')}, 'Yes'))"


def sorted_object_json(names: Column, values: Column) -> Column:
    """JSON object text of name -> value with keys in byte order and no white space."""
    entries = F.arrays_zip(names.alias("k"), values.alias("v"))
    return F.to_json(F.map_from_entries(F.array_sort(entries)))


# A JSON number outside strings: everything before it is matched from the last match on, strings as a whole.
_NUMBER = (
    r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[\s,}\]])"
)
_MARK = "\ue000"


def mark_numbers(text: Column) -> Column:
    """The JSON text with its numbers as marked strings, so that parsing keeps them as written (1.50)."""
    return F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"')


def unmark_numbers(text: Column) -> Column:
    """Numbers marked by mark_numbers as they were, in JSON text or as a value taken from it."""
    return F.regexp_replace(text, f'"?{_MARK}([0-9.eE+-]+)"?', "$1")


def normalize_object_json(text: Column) -> Column:
    """The same JSON object as text, keys in byte order, no white space; null stays null.

    VARIANT stores object fields sorted by key bytes, so a parse and re-print
    gives the canonical form; numbers keep their text.
    """
    return unmark_numbers(F.to_json(F.try_parse_json(mark_numbers(text))))


def object_map(text: Column) -> Column:
    """MAP<STRING, STRING> of a JSON object text; non-string values keep their JSON text."""
    return F.from_json(text, "MAP<STRING, STRING>")


def has_key(text: Column, key: str) -> Column:
    """True when the qualifier object has exactly this key."""
    return F.coalesce(F.map_contains_key(object_map(text), F.lit(key)), F.lit(False))
