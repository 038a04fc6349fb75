"""Expressions for parsing and formatting CSV text stored in a column.

Spark's CSV reader needs one schema for all files and hides errors such as an unclosed quote. Each upload
has its own header and must be validated separately, so uploads are parsed with these expressions instead.
Every quantifier in the patterns is possessive, which keeps matching linear and avoids stack overflows
regardless of cell length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that are treated as missing.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# A quote is special only at the start of a field, and a carriage return only before a line feed.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED_TEXT}'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n)'
_RECORD = rf"(?:{_LINE_WITHOUT_QUOTES}|(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+)"
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some tools write."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def first_record(text: Column) -> Column:
    """Return the text of the first record."""
    return F.regexp_extract(text, _RECORD, 0)


def split_chunks(text: Column, records_per_chunk: int) -> Column:
    """Split the text into chunks of ``records_per_chunk`` complete records. The last chunk may have fewer."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?:{_RECORD}(?:\r?\n)*+){{1,{records_per_chunk}}}+"), 0
    )


def split_records(text: Column) -> Column:
    """Split the text into records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a record ends inside a quoted field. This can only happen in a file's last record."""
    return record.contains('"') & record.rlike(_UNCLOSED_QUOTE)


def split_cells(record: Column) -> Column:
    """Split a record into cells, unquoted but otherwise unchanged."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def join_cells(cells: Column) -> Column:
    """Join cells into a CSV record, quoting only where needed."""
    return F.array_join(F.transform(cells, _quote), ",")


def is_missing(cell: Column) -> Column:
    """Check whether a cell exactly matches one of the missing-value tokens."""
    return cell.isin(*MISSING_TOKENS)


def is_number(cell: Column) -> Column:
    """Check whether a cell is a decimal number, with optional sign, exponent and surrounding spaces."""
    return cell.rlike(_NUMBER)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def _quote(cell: Column) -> Column:
    quoted_cell = F.concat(
        F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(cell.rlike('[",\r\n\ufeff]'), quoted_cell).otherwise(cell)
