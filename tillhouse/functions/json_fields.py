"""JSON expressions for parsing objects, splitting concatenated records and inspecting top-level keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.values import has_content

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
# Excludes single quotes and control characters, which json_tuple accepts even where they are invalid JSON.
_PLAIN_TEXT_PATTERN = r"\A[^'\x00-\x1f]*+\z"

# Every stream record starts with this prefix. It cannot match inside a string value, where quotes are escaped.
_RECORD_BOUNDARY_PATTERN = r'(?=\{"event_id")'
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_UNESCAPED_CONTENT_PATTERN = r'[^"\\\x00-\x1f]*+'


def extract_fields_fast(text: Column, keys: Sequence[str]) -> Column:
    """Return a generator of one column per key, several times faster than :func:`parse_leading_object` on typical lines.

    Input that it cannot parse reliably yields all nulls and should fall back to :func:`parse_leading_object`. This
    includes any text containing ``null``, because ``json_tuple`` would keep the earlier value of a duplicate key.
    """
    return F.json_tuple(
        F.when(text.rlike(_PLAIN_TEXT_PATTERN) & ~text.contains("null"), text), *keys
    ).alias(*keys)


def parse_leading_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` as strings from the JSON object at the start of ``text``. See :func:`is_corrupt`."""
    schema = ", ".join(f"`{key}` string" for key in [*keys, _CORRUPT_RECORD_COLUMN])
    return F.from_json(
        text,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def is_corrupt(parsed: Column) -> Column:
    """Check whether the input to :func:`parse_leading_object` did not start with a complete JSON object."""
    return parsed.isNull() | parsed[_CORRUPT_RECORD_COLUMN].isNotNull()


def split_records(text: Column) -> Column:
    """Split JSON records that were concatenated without a delimiter into an array."""
    return F.filter(F.split(text, _RECORD_BOUNDARY_PATTERN), has_content)


def strip_string_values(text: Column) -> Column:
    """Replace plain string values in ``text`` with empty strings, preserving keys, value types and validity."""
    return F.regexp_replace(
        text,
        rf'("){_UNESCAPED_CONTENT_PATTERN}("[,}}])|("{_STRING_CONTENT_PATTERN}")',
        "$1$2$3",
    )


def parse_tagged_document(text: Column) -> Column:
    """Parse ``text`` without a known schema into the format expected by :func:`entries_by_key`.

    Spark's parser does not preserve whether a value was quoted and ignores text after the first value. To work
    around this, every string is tagged with an ``s`` prefix, and the text is parsed as the first element of an
    array that ends with a sentinel. The sentinel is untagged, so the input cannot collide with it.
    """
    tagged = F.regexp_replace(text, f'"({_STRING_CONTENT_PATTERN})"', '"s$1"')
    return F.from_json(
        F.concat(F.lit("["), tagged, F.lit(',{"end":0}]')),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )


def entries_by_key(document: Column) -> Column:
    """Return the entries of a :func:`parse_tagged_document` result, sorted by key and then position.

    The result is null unless the document is exactly one JSON object.
    """
    indexed_entries = F.transform(
        F.map_entries(F.get(document, 0)),
        lambda entry, index: F.struct(
            entry["key"].alias("key"),
            index.alias("place"),
            entry["value"].alias("value"),
        ),
    )
    is_single_object = (F.size(document) == 2) & F.map_contains_key(
        F.get(document, 1), "end"
    )
    return F.when(is_single_object, F.sort_array(indexed_entries))


def top_level_types(entries: Column) -> Column:
    """Return ``(key_name, value_kind)`` for each key from :func:`entries_by_key`, using the key's last value."""
    last_entries = F.filter(
        entries,
        lambda entry, index: ~F.get(entries, index + 1)["key"].eqNullSafe(entry["key"]),
    )
    return F.transform(last_entries, _describe_entry)


def _describe_entry(entry: Column) -> Column:
    first_char = F.substring(entry["value"], 1, 1)
    value_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return F.struct(
        F.substr(entry["key"], F.lit(2)).alias("key_name"),
        value_type.alias("value_kind"),
    )
