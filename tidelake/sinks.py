"""Text files for other teams: headed CSV, and one JSON object per line.

Both come back through ``tag_csv_lines`` and ``tag_json_lines`` unchanged: null, empty text
and the text ``NULL`` stay apart, and times are written in UTC in a format that the reader names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, StringType, TimestampNTZType, TimestampType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# JSON dates have a two-digit year, read as 20yy.
JSON_DATE_FORMAT = "MM/dd/yy"
_SCIENTIFIC = r"^(-?)([0-9]+)(?:\.([0-9]+))?E([+-]?[0-9]+)$"


def format_timestamp(value: Column, pattern: str) -> Column:
    """A time in UTC by a date-time pattern, whatever the session's time zone."""
    options = {"timestampFormat": pattern, "timestampNTZFormat": pattern, "timeZone": "UTC"}
    return F.get_json_object(F.to_json(F.struct(value.alias("t")), options), "$.t")


def plain_number(value: Column) -> Column:
    """A number without exponent: ``1.5E-4`` becomes ``0.00015``. No digit is lost."""
    text = value.cast("string")
    part = lambda i: F.regexp_extract(text, _SCIENTIFIC, i)
    digits = F.concat(part(2), part(3))
    point = F.length(part(2)) + part(4).cast("int")  # digits before the point
    whole = F.rpad(F.substring(digits, F.lit(1), point), F.greatest(point, F.lit(0)), "0")
    rest = F.substring(digits, F.greatest(point, F.lit(0)) + 1, F.length(digits))
    long = F.concat(
        part(1), F.when(point > 0, whole).otherwise("0"),
        F.when(rest != "", F.concat(F.lit("."), F.repeat(F.lit("0"), F.greatest(-point, F.lit(0))), rest)).otherwise(""),
    )
    return F.when(text.rlike(_SCIENTIFIC), long).otherwise(text)


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def csv_field(value: Column, dtype: DataType, timestamp_format: str) -> Column:
    """One field's text; null is an empty field, and text always stands in quotes."""
    if isinstance(dtype, StringType):
        broken = F.raise_error(F.lit("text with a line feed can't be written as one CSV line"))
        text = F.when(F.contains(value, F.lit("\n")), broken.cast("string")).otherwise(_quoted(value))
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        text = format_timestamp(value, timestamp_format)
        text = F.when(text.rlike('[," ]$|^[," ]|[,"]'), _quoted(text)).otherwise(text)
    elif isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        text = plain_number(value)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def write_csv_files(df: DataFrame, path: str, timestamp_format: str = TIMESTAMP_FORMAT) -> None:
    """Replace the files at ``path`` by CSV files that each begin with a header line.

    A task writes one file, so the header goes before its first row. No rows give an empty file.
    A single column that is null is written as ``NULL``, since a blank line is no record.
    """
    fields = df.schema.fields
    header = ",".join('"' + f.name.replace('"', '""') + '"' if any(c in f.name for c in ',"') else f.name for f in fields)
    line = F.concat_ws(",", *[csv_field(F.col(f"`{f.name}`"), f.dataType, timestamp_format) for f in fields])
    if len(fields) == 1:
        line = F.when(line == "", F.lit("NULL")).otherwise(line)
    numbered = df.select(line.alias("line"), F.monotonically_increasing_id().alias("row"))
    first = F.col("row").bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = numbered.select(F.explode(F.when(first, F.array(F.lit(header), "line")).otherwise(F.array("line"))).alias("value"))
    lines.write.mode("overwrite").option("lineSep", "\n").option("maxRecordsPerFile", 0).text(path)


def write_json_files(df: DataFrame, path: str, timestamp_format: str = TIMESTAMP_FORMAT) -> None:
    """Replace the files at ``path`` by files with one JSON object per line; nulls are written as ``null``."""
    options = {
        "timestampFormat": timestamp_format, "timestampNTZFormat": timestamp_format, "dateFormat": JSON_DATE_FORMAT,
        "timeZone": "UTC", "ignoreNullFields": "false", "lineSep": "\n",
    }
    df.write.mode("overwrite").options(**options).json(path)
