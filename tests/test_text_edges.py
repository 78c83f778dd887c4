"""Lines at the edge of the formats: very long fields, stray carriage returns, text after a JSON value."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake import lake
from tidelake.functions.json import parse_variant
from tidelake.functions.text import parse_integral, split_csv, strip_final_cr
from tidelake.operators.tagging import tag_csv_lines
from tidelake.sources import feeds
from tidelake.sources.schemas import MARKER


def test_quoted_fields_of_any_length(spark):
    # Invented lines: a long quoted field with commas, and a quote that never closes.
    long = '"' + "a,b" * 350_000 + '"'
    df = spark.createDataFrame([(1, f"x,{long},y"), (2, '"' + "a" * 1_000_000)], "id int, line string")
    rows = {r["id"]: r["f"] for r in df.select("id", split_csv(F.col("line")).alias("f")).collect()}
    assert rows[1] == ["x", long, "y"] and len(rows[2]) == 1


def test_only_one_final_carriage_return_goes(spark):
    row = spark.range(1).select(strip_final_cr(F.lit("5\r\r")).alias("a"), parse_integral(F.lit("5\r"), "int").alias("b"), parse_integral(F.lit("5"), "int").alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == ("5\r", None, 5)


@pytest.mark.parametrize("line, good", [
    ('{"City": "A"}', True), ('[{"City": "A"}, {"City": "B"}]', True), ('{"City": "A"} {"City": "B"}', False),
    ('{"City": "A"}junk}', False), ('{"City": "A"}}', False), ('{"City": "A"}, {"City": "B"}', False), ('{"City": "A"}] , [{}', False),
])
def test_a_json_line_is_one_value(spark, line, good):
    assert spark.range(1).select(parse_variant(F.lit(line)).isNotNull().alias("ok")).first()["ok"] is good


def test_large_partitions_are_written_by_several_tasks(spark, tmp_path):
    df = spark.range(2_000_000, numPartitions=8).select(F.expr("uuid()").alias("v"), F.when(F.col("id") % 100 == 0, "b").otherwise("a").alias("p"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    try:
        lake.write_parquet(df, f"{tmp_path}/out", partition_by=["p"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "out" / "p=a").glob("*.parquet"))) > 1


def test_parsing_stays_short_enough_for_the_jvm_to_compile(spark, capsys):
    fields = ["date date", *(f"name{i} string" for i in range(2)), *(f"count{i} int" for i in range(7))]
    schema = StructType.fromDDL(", ".join(fields) + f", {MARKER} string")
    lines = spark.range(3).selectExpr("'f' AS file_name", "id AS line_no", "concat('2020-03-14,a,b', repeat(',1', 7)) AS line")
    tag_csv_lines(lines, schema).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM only interprets longer methods


def test_a_large_feed_is_spread_over_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "TASK_LINES", 100)
    rows = spark.range(10_000).selectExpr("'f' AS file_name", "id AS line_no", "'x' AS line", "timestamp_ntz'2020-01-01' AS landed_at")
    rows.coalesce(1).write.parquet(f"{tmp_path}/{feeds.COUNTIES.feed}.parquet")
    read = feeds.read_feed(spark, str(tmp_path), feeds.COUNTIES)
    sizes = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) <= 200
