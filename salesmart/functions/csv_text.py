"""Parse CSV text into records and fields.

Spark's CSV source applies one header to all files and does not expose a record's field count.
These expressions preserve per-file headers and field counts, for folders whose files have
different schemas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substring,
    transform,
    when,
)

from salesmart.functions.text import strip

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\A\ufeff|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def split_records(text: Column) -> Column:
    """Split file contents into raw records, skipping empty lines and a leading byte order mark."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def parse_header(text: Column) -> Column:
    """Parse only the first record and return its trimmed fields, or null if there is no record."""
    return transform(
        parse_fields(regexp_substr(text, lit(_RECORD))), lambda name: strip(name)
    )


def parse_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
