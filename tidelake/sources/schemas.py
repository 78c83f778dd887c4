"""The schema registry: stored data-type JSON documents, one row per dataset and version.

Ingest never infers a schema. It takes the newest version of a dataset whose document is a
struct; versions that are not structs (or not JSON) are rejected with a clear reason.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MARKER = "Corrupted"

REGISTRY_COLUMNS = ("schema_id", "product", "dataset", "schema_file", "version", "registered_at", "schema_json")

# The parts of a data-type document that a field listing needs; ``type`` stays JSON text
# so nested types come back as written.
_FIELD_LIST_SCHEMA = (
    "struct<type:string, fields:array<struct<name:string, type:string, nullable:boolean,"
    " metadata:map<string,string>>>>"
)


class SchemaRejected(ValueError):
    """A stored schema version cannot type a dataset."""


@dataclass(frozen=True)
class StoredSchema:
    dataset: str
    version: int
    schema: StructType

    @property
    def data_fields(self) -> list[StructField]:
        return [f for f in self.schema.fields if f.name != MARKER]


def decode_schema(schema_json: str) -> StructType:
    """Decode one stored document; raise SchemaRejected unless it is a struct type."""
    try:
        doc = json.loads(schema_json)
    except (TypeError, ValueError) as exc:
        raise SchemaRejected(f"not valid JSON: {exc}") from exc
    if not isinstance(doc, dict) or doc.get("type") != "struct":
        kind = doc.get("type") if isinstance(doc, dict) else type(doc).__name__
        raise SchemaRejected(f"not a struct type (found {kind!r})")
    try:
        schema = StructType.fromJson(doc)
    except Exception as exc:
        raise SchemaRejected(f"unreadable struct: {exc}") from exc
    return with_marker(schema)


def with_marker(schema: StructType, marker: str = MARKER) -> StructType:
    """The schema with the corrupt-record marker as its last string field."""
    if marker in schema.fieldNames():
        return schema
    return StructType(schema.fields + [StructField(marker, StringType(), True, {"name": marker})])


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*REGISTRY_COLUMNS)


def latest_struct_schema(registry: DataFrame, dataset: str, version: int | None = None) -> StoredSchema:
    """Newest struct version of a dataset (or exactly ``version`` when given).

    Only that dataset's versions reach the driver: a handful of small documents.
    """
    rows = (
        registry.where(F.col("dataset") == dataset)
        .select("version", "schema_json")
        .orderBy(F.col("version").desc())
        .collect()
    )
    if version is not None:
        rows = [r for r in rows if r["version"] == version]
        if not rows:
            raise SchemaRejected(f"{dataset}: no stored version {version}")
    reasons = []
    for row in rows:
        try:
            return StoredSchema(dataset, int(row["version"]), decode_schema(row["schema_json"]))
        except SchemaRejected as exc:
            reasons.append(f"version {row['version']}: {exc}")
    raise SchemaRejected(f"{dataset}: no usable struct schema ({'; '.join(reasons) or 'no versions'})")


def parsed_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with the document decoded as a field list (null when not a struct)."""
    doc = F.from_json(F.col("schema_json"), _FIELD_LIST_SCHEMA)
    is_struct = doc.isNotNull() & (doc["type"] == "struct") & doc["fields"].isNotNull()
    return registry.select(
        "schema_id", "product", "dataset", "version",
        F.when(is_struct, doc["fields"]).alias("fields"),
    )
