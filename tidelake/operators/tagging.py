"""Turn raw feed lines into typed rows tagged with a corrupt-record marker.

The verdict is computed from the line itself, never from the columns a caller later
selects, so projecting or counting a tagged frame cannot hide malformed records (a plain
file reader decides "corrupt" from the columns a query touches). All work is built-in
Spark expressions: a regex split, strict ``try_*`` conversions and VARIANT for JSON, so the
whole parse stays in one whole-stage-codegen span with no Python and no shuffle.

The final projection goes through ``inline(array(struct(...)))``. A filter on the marker
cannot be pushed through that generator, so splitting the tagged frame into valid and
corrupt rows evaluates the parse once rather than once per predicate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake.functions import json as jf
from tidelake.functions.text import NULL_TOKEN, field_text, parse_text_as, split_csv, strip_final_cr
from tidelake.sources.schemas import MARKER

REASON_FIELD_COUNT = "field_count"
REASON_TYPE = "type"


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols, F.lit(False))


def _data_fields(schema: StructType, marker: str):
    fields = [f for f in schema.fields if f.name != marker]
    if not fields:
        raise ValueError("schema has no data fields")
    return fields


def _restore_metadata(df: DataFrame, schema: StructType, names: list[str]) -> DataFrame:
    by_name = {f.name: f for f in schema.fields}
    cols = [
        F.col(n).alias(n, metadata=by_name[n].metadata) if n in by_name and by_name[n].metadata else F.col(n)
        for n in names
    ]
    return df.select(*cols)


def tag_csv_lines(
    lines: DataFrame,
    schema: StructType,
    *,
    keep: tuple[str, ...] = ("file_name", "line_no"),
    marker: str = MARKER,
    null_token: str | None = NULL_TOKEN,
    timestamp_format: str | None = None,
    header_lines: int = 1,
    header: str | None = None,
    with_reason: bool = False,
    skipped_as: str | None = None,
) -> DataFrame:
    """Typed, tagged rows of headed CSV lines bound to the schema's data fields by position.

    ``lines`` needs ``line_no`` and ``line`` plus the ``keep`` columns. The first
    ``header_lines`` lines of each file are skipped, and so are lines empty after dropping a
    final carriage return. Lines without numbers name a boolean column ``header`` that marks
    the header lines. Times must have the caller's ``timestamp_format`` where one is given. A record whose field count differs from the schema's, or with a
    non-null field that fails its type, is corrupt: its data fields are null and the marker
    holds the line without its final carriage return. With ``with_reason`` two more columns
    say why: ``reason`` (field_count or type) and ``field`` (first failing field).
    With ``skipped_as`` the header and blank lines are kept, flagged true in that column,
    with null fields and a null marker, so one pass can account for every line.
    """
    fields = _data_fields(schema, marker)
    body = strip_final_cr(F.col("line"))
    is_header = F.col(header) if header else F.col("line_no") <= header_lines
    is_skipped = F.col("_header") | (F.col("_body") == "")
    staged = lines.select(*keep, is_header.alias("_header"), body.alias("_body"))
    if skipped_as:
        staged = staged.select(*keep, "_body", is_skipped.alias(skipped_as))
        keep = tuple(keep) + (skipped_as,)
    else:
        staged = staged.where(~is_skipped).select(*keep, "_body")
    # Fields are cleaned in the array. One expression for each field would make the compiled method so long
    # that the JVM only interprets it; for the same reason the verdict below is a column.
    texts = F.transform(split_csv(F.col("_body")), lambda field: field_text(F.trim(field), null_token))
    staged = staged.select(*keep, "_body", texts.alias("_texts"))
    n = len(fields)
    # One projection per step: each value is computed once and referenced by column, so
    # no expression is evaluated again inside a conditional branch.
    staged = staged.select(
        *keep, "_body", (F.size("_texts") == n).alias("_count_ok"), *[F.get(F.col("_texts"), i).alias(f"_t{i}") for i in range(n)],
    )
    staged = staged.select(
        *keep, "_body", "_count_ok", *[f"_t{i}" for i in range(n)],
        *[parse_text_as(F.col(f"_t{i}"), f.dataType, timestamp_format).alias(f"_v{i}") for i, f in enumerate(fields)],
    )
    bad = [F.col(f"_t{i}").isNotNull() & F.col(f"_v{i}").isNull() for i in range(n)]
    flags = [b.alias(f"_b{i}") for i, b in enumerate(bad)] if with_reason else []
    corrupt = ~F.col("_count_ok") | _any(bad)
    if skipped_as:
        corrupt = ~F.col(skipped_as) & corrupt
    staged = staged.select(*keep, "_body", "_count_ok", *[f"_v{i}" for i in range(n)], *flags, corrupt.alias("_corrupt"))
    corrupt = F.col("_corrupt")
    parts = [F.when(~corrupt, F.col(f"_v{i}")).alias(f.name) for i, f in enumerate(fields)]
    if skipped_as:
        parts = [F.when(~F.col(skipped_as), p).alias(f.name) for p, f in zip(parts, fields)]
    parts.append(F.when(corrupt, F.col("_body")).alias(marker))
    if with_reason:
        first_bad = F.coalesce(*[F.when(F.col(f"_b{i}"), F.lit(f.name)) for i, f in enumerate(fields)])
        parts.append(F.when(~F.col("_count_ok"), F.lit(REASON_FIELD_COUNT)).when(corrupt, F.lit(REASON_TYPE)).alias("reason"))
        parts.append(F.when(F.col("_count_ok") & corrupt, first_bad).alias("field"))
    out = staged.select(*keep, F.inline(F.array(F.struct(*parts))))
    names = list(keep) + [f.name for f in fields] + [marker] + (["reason", "field"] if with_reason else [])
    return _restore_metadata(out, schema, names)


def tag_json_lines(
    lines: DataFrame,
    schema: StructType,
    *,
    keep: tuple[str, ...] = ("file_name", "line_no"),
    marker: str = MARKER,
    null_token: str | None = None,
    timestamp_format: str | None = None,
    flag: str | None = "corrupt",
) -> DataFrame:
    """Typed, tagged rows of line-delimited JSON, bound to the schema's data fields by exact key.

    Every line is read; empty lines give no row. One object gives one row (``element`` 1),
    a trailing comma after it ignored; an array of objects gives one row per object. Any
    other line gives one corrupt row holding the raw line. Unknown keys are ignored and a
    missing key or JSON null is null. With ``null_token`` set, a JSON string equal to it
    reads as null in any field, and with ``timestamp_format`` times must have that form.
    """
    fields = _data_fields(schema, marker)
    body = jf.json_body(F.col("line"))
    staged = (
        lines.where(~jf.blank(F.col("line")))
        .select(*keep, "line", body.alias("_body"))
        .select(*keep, "line", jf.parse_variant(F.col("_body")).alias("_v"))
        .select(*keep, "line", F.posexplode(jf.elements(F.col("_v"))).alias("_pos", "_item"))
    )
    item = F.col("_item")
    values, fails = [], []
    for i, f in enumerate(fields):
        v, bad = jf.typed_member(jf.member(item, f.name), f.dataType, null_token, timestamp_format)
        values.append(v.alias(f"_v{i}"))
        fails.append(bad.alias(f"_b{i}"))
    staged = staged.select(
        *keep, "line", (F.col("_pos") + 1).cast("int").alias("element"),
        jf.is_object(item).alias("_obj"), *values, *fails,
    )
    corrupt = ~F.col("_obj") | _any([F.col(f"_b{i}") for i in range(len(fields))])
    parts = [F.when(~corrupt, F.col(f"_v{i}")).alias(f.name) for i, f in enumerate(fields)]
    if flag:
        parts.append(corrupt.alias(flag))
    parts.append(F.when(corrupt, F.col("line")).alias(marker))
    out = staged.select(*keep, "element", F.inline(F.array(F.struct(*parts))))
    names = list(keep) + ["element"] + [f.name for f in fields] + ([flag] if flag else []) + [marker]
    return _restore_metadata(out, schema, names)


def valid_rows(tagged: DataFrame, marker: str = MARKER) -> DataFrame:
    """Records that parsed fully (marker null)."""
    return tagged.where(F.col(marker).isNull())


def corrupt_rows(tagged: DataFrame, marker: str = MARKER) -> DataFrame:
    """Malformed records with their raw text in the marker."""
    return tagged.where(F.col(marker).isNotNull())
