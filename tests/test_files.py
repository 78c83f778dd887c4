"""Delivered files, callers' time formats and text sinks. All file contents are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake import sinks
from tidelake.operators.tagging import tag_csv_lines, tag_json_lines
from tidelake.sources.feeds import DatasetSpec

STOCK = DatasetSpec("stock", "shop", "", "csv", "stock.csv", "stock-schema.json")


@pytest.fixture
def small_splits(spark):
    """Files read in splits of a few hundred bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    for name in names:
        spark.conf.set(name, "300")
    yield
    for name in names:
        spark.conf.unset(name)


def put(root, name, text):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_callers_time_format_is_the_only_one(spark, zone):
    schema = StructType.fromDDL("t timestamp, u timestamp_ntz")
    texts = ["29/03/2020 02:30:00", "01/12/2020 23:59:59", "1/12/2020 23:59:59", "31/02/2020 10:00:00", "2020-12-01T23:59:59", "01/12/2020 23:59:59 PM", "01/12/2020 24:00:00"]
    good = {t: dt.datetime.strptime(t, "%d/%m/%Y %H:%M:%S") for t in texts[:2]}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        csv = spark.createDataFrame([(i, f"{t},{t}") for i, t in enumerate(texts, 2)], "line_no bigint, line string")
        js = spark.createDataFrame([(f'{{"t": "{t}", "u": "{t}"}}',) for t in texts], "line string")
        for tagged in (
            tag_csv_lines(csv, schema, keep=(), timestamp_format="dd/MM/yyyy HH:mm:ss"),
            tag_json_lines(js, schema, keep=(), timestamp_format="dd/MM/yyyy HH:mm:ss"),
        ):
            rows = tagged.select(F.unix_seconds("t"), F.col("u").cast("string"), "Corrupted").collect()
            found = {(s, u) for s, u, bad in rows if bad is None}
            assert found == {(int(v.replace(tzinfo=dt.timezone.utc).timestamp()), str(v)) for v in good.values()}
            assert sum(bad is not None for *_, bad in rows) == len(texts) - 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


ODD_TEXTS = [None, "", "NULL", " padded ", 'say "hi"', "a,b", "Forlì-Cesena", '"', "\\", "x\r", "'"]
ODD_NUMBERS = [None, 0.0, -1.5e-7, 1e-300, 1.7976931348623157e308, 123456789.125, 1e7, -12.0, 5e-324, 0.1 + 0.2]


def test_a_single_null_column_and_a_line_feed(spark, tmp_path):
    one = spark.createDataFrame([(None,), ("",)], "a string").coalesce(1)
    sinks.write_csv_files(one, f"{tmp_path}/one")
    assert sorted(r[0] for r in spark.read.text(f"{tmp_path}/one").collect()) == ['""', "NULL", "a"]
    with pytest.raises(Exception, match="line feed"):
        sinks.write_csv_files(spark.createDataFrame([("a\nb",)], "a string"), f"{tmp_path}/two")


def test_plain_numbers(spark):
    numbers = [1.5e-4, 1.23456789e7, 1e22, -3.25e-10, 7.0, math.pi]
    df = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", sinks.plain_number(F.col("x")).alias("s"))
    for x, s in df.collect():
        assert "E" not in s and float(s) == x
