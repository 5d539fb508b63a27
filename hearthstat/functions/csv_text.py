"""Strict parsing of CSV text stored in a column.

Spark's built-in CSV reader is lenient: it closes unterminated quotes, trims numbers and accepts
several date formats. Quarantining bad records requires knowing exactly what was wrong, so these
expressions accept only well-formed text and return null otherwise. The patterns use possessive
quantifiers, so they run in linear time and constant stack space on input of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "NA"

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'
# Allow text after a closing quote when splitting records, so it invalidates only its own record.
_FIELD_IN_BODY = rf'(?:{_QUOTED}|(?!"))[^,\n]*+'

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A(?:NaN|[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_records(body: Column) -> Column:
    """Split CSV text into records, allowing multiline quoted fields; null if a quote is unclosed."""
    quotes_closed = body.rlike(rf"\A{_FIELD_IN_BODY}(?:[,\n]{_FIELD_IN_BODY})*+\z")
    record_pattern = F.lit(rf"\n({_FIELD_IN_BODY}(?:,{_FIELD_IN_BODY})*+)")
    return F.when(
        quotes_closed, F.regexp_extract_all(F.concat(F.lit("\n"), body), record_pattern)
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields; null if a quoted field does not end at a closing quote."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})")
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def get_field(fields: str, position: int) -> Column:
    """Return the field at a zero-based position, or null if it is missing, empty or ``NULL_TOKEN``."""
    return F.expr(f"nullif(nullif(get({fields}, {position}), ''), '{NULL_TOKEN}')")


def to_integer(field: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if malformed or out of range."""
    return F.when(field.rlike(_INTEGER), field.try_cast(data_type))


def to_decimal(field: Column) -> Column:
    """Parse NaN or a number with optional sign, fraction and exponent as a double; null otherwise."""
    return F.when(field.rlike(_DECIMAL), field.try_cast("double"))


def to_iso_date(field: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format; null otherwise."""
    return F.when(field.rlike(_ISO_DATE), field.try_cast("date"))
