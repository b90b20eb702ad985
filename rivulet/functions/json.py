"""Decoding message bytes, parsing JSON records and rendering them as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON options for records of unknown shape: field names may be unquoted.
RECORD_JSON_OPTIONS = {"allowUnquotedFieldNames": "true", "mode": "PERMISSIVE"}


def utf8_text(col: Column) -> Column:
    """Bytes decoded as UTF-8; each invalid sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def parse_record(text: Column) -> Column:
    """Parse one JSON object into ``map<string,string>``.

    Each top-level value becomes its text: strings unquoted with escapes
    resolved, numbers in Java's shortest double form when they have a fraction
    or exponent (``7.50`` -> ``7.5``, ``3e2`` -> ``300.0``), objects and arrays as
    compact JSON, JSON null as a null value.  A repeated name keeps its later
    value.  Anything that is not one JSON object gives null, including an
    object followed by other text.
    """
    # Inside brackets, text after the object breaks the array or adds an element to it.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", RECORD_JSON_OPTIONS)
    one = F.filter(F.array(listed), lambda found: F.size(found) == 1)
    record = F.get(F.transform(one, lambda found: _later_values(found[0])), F.lit(0))
    return F.when(text.rlike(r"\A[ \t\r\n]*\{") & text.rlike(r"\}[ \t\r\n]*\z"), record)


def _later_values(record: Column) -> Column:
    """The map with the last entry of each name that it holds more than once."""
    names = F.map_keys(record)
    last = F.filter(F.map_entries(record), lambda e, k: ~F.array_contains(
        F.slice(names, k + 2, F.greatest(F.size(names), F.lit(1))), e["key"]))
    return F.when(F.size(F.array_distinct(names)) == F.size(names), record).otherwise(F.map_from_entries(last))


def utf16_key(col: Column) -> Column:
    """A binary sort key that orders strings by UTF-16 code units, as Java's
    ``String.compareTo`` does.  Spark orders strings by UTF-8 bytes, which
    differs for characters U+E000..U+FFFF against supplementary characters."""
    return F.encode(col, "UTF-16BE")


def render_map(attrs: Column) -> Column:
    """``{name=value, ...}`` with entries sorted by name in UTF-16 order, null
    values shown as ``null`` and nothing quoted; an empty map gives ``{}``."""
    keyed = F.transform(
        F.map_entries(attrs),
        lambda e: F.struct(utf16_key(e["key"]).alias("k16"),
                           F.concat(e["key"], F.lit("="),
                                    F.coalesce(e["value"], F.lit("null"))).alias("entry")))
    entries = F.transform(F.array_sort(keyed), lambda e: e["entry"])
    return F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}"))


def to_json_keep_nulls(struct_col: Column) -> Column:
    """Compact JSON of a struct with members in struct order and nulls written as null."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def append_raw_members(json_obj: Column, members: list[tuple[str, Column]]) -> Column:
    """Append members whose values are already JSON text (or null) to a JSON object."""
    parts: list[Column] = []
    body = F.regexp_replace(json_obj, "\\}\\z", "")
    for name, value in members:
        parts.append(F.lit(f',"{name}":'))
        parts.append(F.coalesce(value, F.lit("null")))
    return F.concat(body, *parts, F.lit("}"))
