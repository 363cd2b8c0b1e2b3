"""Expressions for parsing CSV files whose entire content is stored in a column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# A field may start with quoted sections, which can span lines. Possessive quantifiers keep
# matching linear and avoid a stack overflow, regardless of file size.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def csv_records(content: Column) -> Column:
    """Split CSV text into an array of non-empty records, including the header."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def csv_fields(record: Column) -> Column:
    """Split a record into an array of fields. Empty fields become null; other text is preserved."""

    def unquote(field: Column) -> Column:
        inner_text = substring(
            field, 2, length(field) - 1 - field.endswith('"').cast("int")
        )
        unescaped = when(
            field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
        )
        return when(~field.isin("", '"', '""'), unescaped.otherwise(field))

    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return transform(fields, unquote)
