"""Parse whole-file CSV text, for inputs where each file has its own header.

Spark's CSV reader applies one schema to every file in a scan and cannot reject a file as a whole.
Fields are comma-delimited and records end with LF or CRLF. A field that starts with a quote may contain
commas, line breaks and doubled quotes up to its closing quote; elsewhere a quote is a literal character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_PLAIN_RECORD = r'[^"\r\n]++'
_IGNORED_PREFIX = r"(?:\A\uFEFF)?+(?:\r?\n)*+"

_NEXT_RECORD = (
    rf"\G{_IGNORED_PREFIX}(?!\z)((?:{_PLAIN_RECORD}|{_RECORD})(?=\r?\n|\z)|(?s:.++))"
)
_NEXT_FIELD = rf"\G({_FIELD}),"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'


def split_records(body: Column) -> Column:
    """Split CSV text into an array of records, dropping the byte-order mark and empty lines.

    A record with an unclosed quote extends to the end of the file.
    """
    return F.regexp_extract_all(body, F.lit(_NEXT_RECORD), 1)


def has_unclosed_quote(record: Column) -> Column:
    return ~record.rlike(rf"\A{_RECORD}\z")


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted string fields."""
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD), 1)
    return F.when(record.contains('"'), F.transform(fields, _unquote_field)).otherwise(
        F.split(record, ",")
    )
