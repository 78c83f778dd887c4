"""Column expressions that read JSON text through Spark's VARIANT type.

VARIANT keeps the JSON token type of every value, so a field can insist on a JSON integer
and refuse the string "5000", a fraction or an exponent, which a typed ``from_json`` cannot
tell apart once the value is converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    ByteType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tidelake.functions.text import parse_short_us_date, parse_timestamp

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def blank(line: Column) -> Column:
    """A line holding nothing but whitespace gives no row."""
    return F.regexp_replace(line, r"^\s+|\s+$", "") == ""


def json_body(line: Column) -> Column:
    """The line without surrounding whitespace and without one trailing comma."""
    return F.regexp_replace(F.regexp_replace(line, r"^\s+|\s+$", ""), r"\s*,$", "")


def parse_variant(body: Column) -> Column:
    """VARIANT of a line that holds exactly one JSON object or array, else null.

    The VARIANT parser stops after the first complete value and ignores the rest of its
    input. So the line must also parse inside a list, as its only element, and inside an
    object: text after the first value breaks at least one of the two.
    """
    v = F.try_parse_json(body)
    kind = F.schema_of_variant(v)
    whole_object = kind.startswith("OBJECT") & body.endswith("}")
    whole_array = kind.startswith("ARRAY") & body.endswith("]")
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    wrapped = F.try_parse_json(F.concat(F.lit('{"v": '), body, F.lit("}")))
    alone = F.coalesce((F.size(listed) == 1) & wrapped.isNotNull(), F.lit(False))
    return F.when((whole_object | whole_array) & alone, v)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def elements(v: Column) -> Column:
    """Array of records: the elements of a JSON array, or the value itself."""
    as_array = F.try_variant_get(v, "$", "array<variant>")
    return F.when(F.schema_of_variant(v).startswith("ARRAY"), as_array).otherwise(F.array(v))


def member(v: Column, name: str) -> Column:
    """The value under an exact key, or null when the key is missing."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(v, f"$['{escaped}']", "variant")


def typed_member(
    value: Column, dtype: DataType, null_token: str | None, timestamp_format: str | None = None
) -> tuple[Column, Column]:
    """(value, failed) for one JSON value under the declared type.

    Missing and JSON null are null and never fail. With ``null_token`` set, a JSON string
    equal to it also reads as null.
    """
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    absent = value.isNull() | (kind == "VOID")
    if null_token is not None:
        absent = absent | ((kind == "STRING") & (as_text == null_token))
    if isinstance(dtype, StringType):
        scalar = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
        out = F.when(scalar, as_text)
        failed = ~scalar
    elif isinstance(dtype, (IntegerType, LongType, ShortType, ByteType)):
        target = dtype.simpleString()
        out = F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(value, "$", target))
        failed = out.isNull()
    elif isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        numeric = kind.isin(*_INTEGER_KINDS) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
        out = F.when(numeric, F.try_variant_get(value, "$", dtype.simpleString()))
        failed = out.isNull()
    elif isinstance(dtype, DateType):
        out = F.when(kind == "STRING", parse_short_us_date(as_text))
        failed = out.isNull()
    elif isinstance(dtype, TimestampNTZType):
        out = F.when(kind == "STRING", parse_timestamp(as_text, ntz=True, pattern=timestamp_format))
        failed = out.isNull()
    elif isinstance(dtype, TimestampType):
        out = F.when(kind == "STRING", parse_timestamp(as_text, pattern=timestamp_format))
        failed = out.isNull()
    elif isinstance(dtype, BooleanType):
        out = F.when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        failed = out.isNull()
    else:
        out = F.try_variant_get(value, "$", dtype.simpleString())
        failed = out.isNull()
    out = F.when(~absent, out).cast(dtype)
    failed = F.when(absent, F.lit(False)).otherwise(F.coalesce(failed, F.lit(True)))
    return out, failed
