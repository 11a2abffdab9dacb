"""Column expressions for parsing CSV text.

``from_csv`` needs the field count in advance and does not expose a record's actual count, which
file validation depends on. The patterns use possessive quantifiers to avoid backtracking and
stack growth on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    when,
)

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++'
_BYTE_ORDER_MARK = "\ufeff"


def csv_records(document: Column, multiline: bool = False) -> Column:
    """Split a document into non-blank records; ``multiline`` allows line breaks in quoted fields."""
    text = ltrim(document, lit(_BYTE_ORDER_MARK))
    records = (
        regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
        if multiline
        else split(text, "\r?\n")
    )
    return F.filter(records, lambda record: record.rlike(r"\S"))


def split_csv_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    terminated = concat(record, lit(","))
    quote_aware_fields = regexp_extract_all(
        terminated, lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def csv_value(field: Column) -> Column:
    """Unquote a field without trimming it; return null if the value is empty."""
    unquoted = regexp_replace(substring(field, 2, length(field) - 2), '""', '"')
    return when(
        ~field.isin("", '""'), when(field.like('"%"'), unquoted).otherwise(field)
    )


def csv_header(record: Column) -> Column:
    """Parse column names from a header record; unnamed columns default to ``_c<position>``."""
    return transform(
        split_csv_fields(record),
        lambda field, position: coalesce(
            csv_value(field), format_string("_c%d", position)
        ),
    )
