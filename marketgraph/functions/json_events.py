"""Expressions for parsing JSON text into the eight event fields and serializing them back.

Spark's JSON reader is lenient in ways that would turn malformed input into events: it ignores
content after the first value, unpacks arrays and reads numbers as timestamps. These expressions use
the same parser with a fixed schema but accept exactly one well-formed object.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from marketgraph.schema import EVENT_FIELDS, JSON_TIME_KEY

_TEXT_FIELDS = [
    name for name, data_type in EVENT_FIELDS.items() if data_type == "string"
]

# Strings and variants accept any JSON value, so only syntax errors populate the `error` column.
_RAW_FIELDS = ", ".join(f"`{key}` string" for key in (JSON_TIME_KEY, *_TEXT_FIELDS))
_ENVELOPE_SCHEMA = (
    f"items array<struct<{_RAW_FIELDS}, price variant>>, seal bigint, error string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    # Size alone does not make an object malformed.
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

# The parser also rejects very long keys, and would recurse into a deeply nested price. No event
# field has a long key or holds an array or object, so in long inputs such keys are replaced with
# empty strings: the pattern matches every string, and its groups capture the parts to keep.
_SHORT_TEXT_BYTES = 1_000
_STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_LONG_KEY_PATTERN = rf'(?=(?:[^"\\]|\\.){{100}}+){_STRING_CONTENT_PATTERN}(?="\s*+:)'
_CONTAINER_KEY_PATTERN = rf'{_STRING_CONTENT_PATTERN}(?="\s*+:\s*+[\[{{])'
_STRING_PATTERN = rf'(?s)(")(?:{_LONG_KEY_PATTERN}|{_CONTAINER_KEY_PATTERN})(")|("(?:[^"\\]++|\\.)*+"?)'

# ISO 8601 date and time. Groups: up to the minute; seconds and fraction; offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A((?:\d{4}|[+-]\d{4,6})-\d\d-\d\d[T ]\d\d:\d\d)"
    r"(:\d\d(?:[.,]\d+)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)
# The format that producers use, which covers nearly all of the feed.
_COMMON_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?\z"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def is_non_blank(line: Column) -> Column:
    """Check that the line contains a non-whitespace character."""
    return line.rlike(r"(?U)\S")


def parse_json_object(text: Column) -> Column:
    """Parse ``text`` into a struct of raw event fields; null unless it is exactly one JSON object.

    The text is wrapped in an envelope that ends with the text's own hash as a sentinel (``seal``).
    The parser reaches the sentinel only if it has consumed all of the text.
    """
    sentinel = xxhash64(text)
    is_short = octet_length(text) <= _SHORT_TEXT_BYTES
    sanitized = when(is_short, text).otherwise(
        regexp_replace(text, _STRING_PATTERN, "$1$2$3")
    )
    envelope = concat(
        lit('{"items":['),
        sanitized,
        lit('],"seal":'),
        sentinel.cast("string"),
        lit("}"),
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["error"].isNull()
            & (parsed["seal"] == sentinel)
            & (size(parsed["items"]) == 1)
        )
        return when(is_valid, get(parsed["items"], 0))

    # The one-element array binds the parsed value to a name, so the text is parsed only once.
    return get(
        transform(
            array(from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input gives null."""

    def extract_group(group: int, default: str | None) -> Column:
        return coalesce(
            nullif(regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), lit("")),
            lit(default),
        )

    normalized = concat(
        extract_group(1, None),
        translate(extract_group(2, ":00"), ",", "."),
        extract_group(3, "Z"),
    )
    with_zone = when(
        text.rlike(_COMMON_TIMESTAMP_PATTERN), concat(text, lit("Z"))
    ).otherwise(normalized)
    return with_zone.try_cast("timestamp")


def event_fields(raw: Column) -> list[Column]:
    """Return the eight typed fields of a :func:`parse_json_object` struct, each null if invalid."""
    return [
        parse_iso_timestamp(raw[JSON_TIME_KEY]).alias("event_time"),
        *(raw[name].alias(name) for name in _TEXT_FIELDS),
        # A string keeps its quotes when serialized, so only JSON numbers cast successfully.
        to_json(raw["price"]).try_cast("double").alias("price"),
    ]


def event_to_json() -> Column:
    """Serialize the row's event fields as one JSON line in the feed's format."""
    fields = struct(col("event_time").alias(JSON_TIME_KEY), *_TEXT_FIELDS, "price")
    return to_json(fields, _JSON_TIMESTAMP_OPTIONS)
