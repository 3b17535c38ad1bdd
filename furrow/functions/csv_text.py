"""Parse CSV content stored in a string column, where each row's file may have a different schema.

Spark's CSV reader applies one header to every file in a scan, and ``from_csv`` parses a single record with a fixed
schema. These regexes never backtrack, so they run in time linear in the input length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_TEXT = r'(?:[^"]++|"")*+'

_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{QUOTED_TEXT}")?+{_PLAIN_TEXT}'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_HEADER_FIELD = rf'(?:"{QUOTED_TEXT}"|(?!")){_PLAIN_TEXT}'
_HEADER = rf"\A\uFEFF?+(?:\r?\n)*+({_HEADER_FIELD}(?:,{_HEADER_FIELD})*+)(?:\r?\n|\z)"


def extract_header(content: Column) -> Column:
    """Return the header, skipping any BOM and empty lines. Empty if it is missing or has an unterminated quote."""
    return F.coalesce(F.regexp_extract(content, _HEADER, 1), F.lit(""))


def extract_data_records(content: Column) -> Column:
    """Return the records after the header, skipping empty lines. Quoted fields may span multiple lines."""
    after_header = F.substr(
        content, F.length(F.regexp_extract(content, _HEADER, 0)) + 1
    )
    return F.array_remove(F.regexp_extract_all(after_header, F.lit(_RECORD), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    quoted, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({QUOTED_TEXT})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
