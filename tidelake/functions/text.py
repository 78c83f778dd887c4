"""Column expressions that split and type delimited text, all evaluated inside the JVM.

Every conversion here is strict: a value that does not match the accepted form becomes
null, and callers compare "text present" with "value present" to decide whether a record
is malformed. Nothing here raises, so the expressions are safe under ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# One CSV field per match, on the line with a comma put in front: a double-quoted field
# (which may hold commas and doubled quotes) that ends at the next comma or the end of the
# line, or else any run of characters other than a comma.
# The possessive ``*+`` keeps the matcher from recursing, so a field may have any length.
CSV_FIELD_PATTERN = r',( *"(?:[^"]|"")*+" *(?=,|\z)|[^,]*)'

NULL_TOKEN = "NULL"

_INT_TEXT = r"^-?[0-9]+\z"
_DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_ISO_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
_US_TIMESTAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) (AM|PM)\z"
_SHORT_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def strip_final_cr(line: Column) -> Column:
    """The line without one final carriage return (files with CRLF line ends)."""
    return F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(line)


def split_csv(line: Column) -> Column:
    """Array of the raw (untrimmed, still quoted) fields of a CSV line.

    Lines without a double quote take the plain comma split; only quoted lines pay for
    the quote-aware pattern.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, ",", -1))


def field_text(t: Column, null_token: str | None = NULL_TOKEN) -> Column:
    """Resolve quoting and nulls of a trimmed CSV field.

    An unquoted empty field or the null token is null; a double-quoted field loses its
    quotes and has doubled quotes undone, so a quoted empty field is empty text.
    """
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
    is_null = (t == "") if null_token is None else ((t == "") | (t == null_token))
    return F.when(quoted, inner).when(is_null, F.lit(None).cast("string")).otherwise(t)


def parse_integral(text: Column, spark_type: str) -> Column:
    """Optional minus and digits, in range for the type; anything else is null."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast(spark_type))


def parse_decimal_number(text: Column, spark_type: DataType) -> Column:
    """Plain decimal with a point (no exponent, no grouping, no decimal comma)."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(spark_type))


_US_DATE_PARTS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _iso_date(y: Column, m: Column, d: Column) -> Column:
    """Date of canonical yyyy-MM-dd parts; null for days that do not exist."""
    return F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")).try_cast("date")


def parse_date(text: Column) -> Column:
    """yyyy-MM-dd or M/d/yyyy (one- or two-digit month and day); real days only."""
    def us(i):
        return F.regexp_extract(text, _US_DATE_PARTS, i)

    return (
        F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
        .when(text.rlike(_US_DATE), _iso_date(us(3), us(1), us(2)))
    )


def parse_short_us_date(text: Column) -> Column:
    """MM/dd/yy or M/d/yy with the year read as 20yy; real days only."""
    m = F.regexp_extract(text, _SHORT_US_DATE, 1)
    d = F.regexp_extract(text, _SHORT_US_DATE, 2)
    y = F.regexp_extract(text, _SHORT_US_DATE, 3)
    return F.when(text.rlike(_SHORT_US_DATE), _iso_date(F.concat(F.lit("20"), y), m, d))


def _timestamp_from_parts(y, mo, d, h, mi, s, ntz: bool) -> Column:
    secs = s.cast("decimal(8,6)")
    if ntz:
        return F.try_make_timestamp_ntz(y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), secs)
    return F.try_make_timestamp_ltz(
        y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), secs, F.lit("UTC")
    )


def _has_offset(pattern: str) -> bool:
    """Whether a date-time pattern reads a zone or offset; letters in quotes are plain text."""
    return re.search("[VzOXx]", re.sub("'[^']*'", "", pattern)) is not None


def parse_timestamp_as(text: Column, pattern: str, ntz: bool = False) -> Column:
    """Time in exactly the form of a date-time pattern such as ``dd/MM/yyyy HH:mm:ss``.

    Read as UTC whatever the session's time zone, unless the pattern itself has an offset.
    Another form, a missing leading zero or a day that does not exist gives null.
    """
    if _has_offset(pattern):
        value = F.try_to_timestamp(text, F.lit(pattern))
    else:
        value = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(f"{pattern} xxx"))
    if not ntz:
        return value
    seconds = F.unix_micros(value).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def parse_timestamp(text: Column, ntz: bool = False, pattern: str | None = None) -> Column:
    """A time by the caller's pattern, or else yyyy-MM-ddTHH:mm:ss, yyyy-MM-dd HH:mm:ss or M/d/yyyy h:mm:ss AM/PM, read as UTC."""
    if pattern is not None:
        return parse_timestamp_as(text, pattern, ntz)

    def iso(i):
        return F.regexp_extract(text, _ISO_TIMESTAMP, i)

    def us(i):
        return F.regexp_extract(text, _US_TIMESTAMP, i)

    iso_ok = text.rlike(_ISO_TIMESTAMP) & (iso(6).cast("int") < 60)
    hour12 = us(4).cast("int")
    us_ok = text.rlike(_US_TIMESTAMP) & (us(6).cast("int") < 60) & hour12.between(1, 12)
    hour24 = (hour12 % 12) + F.when(us(7) == "PM", F.lit(12)).otherwise(F.lit(0))
    return (
        F.when(iso_ok, _timestamp_from_parts(iso(1), iso(2), iso(3), iso(4), iso(5), iso(6), ntz))
        .when(us_ok, _timestamp_from_parts(us(3), us(1), us(2), hour24, us(5), us(6), ntz))
    )


def parse_boolean(text: Column) -> Column:
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_text_as(text: Column, dtype: DataType, timestamp_format: str | None = None) -> Column:
    """Type one field's text by the declared Spark type; null when it does not conform.

    Times take the caller's ``timestamp_format``, or else any of the usual forms.
    """
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, IntegerType):
        return parse_integral(text, "int")
    if isinstance(dtype, LongType):
        return parse_integral(text, "bigint")
    if isinstance(dtype, ShortType):
        return parse_integral(text, "smallint")
    if isinstance(dtype, ByteType):
        return parse_integral(text, "tinyint")
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        return parse_decimal_number(text, dtype)
    if isinstance(dtype, DateType):
        return parse_date(text)
    if isinstance(dtype, TimestampNTZType):
        return parse_timestamp(text, ntz=True, pattern=timestamp_format)
    if isinstance(dtype, TimestampType):
        return parse_timestamp(text, pattern=timestamp_format)
    if isinstance(dtype, BooleanType):
        return parse_boolean(text)
    raise TypeError(f"text fields cannot carry type {dtype.simpleString()}")
