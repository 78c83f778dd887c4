"""Tagging verdicts on small built rows, checked against the plain-Python rules."""

import datetime as dt

import brute
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

from tidelake.operators.tagging import corrupt_rows, tag_csv_lines, tag_json_lines, valid_rows
from tidelake.sources.schemas import with_marker

CSV_SCHEMA = with_marker(StructType([
    StructField("d", DateType(), False, {"name": "Day"}),
    StructField("name", StringType()),
    StructField("n", IntegerType()),
    StructField("x", DoubleType()),
    StructField("t", TimestampType()),
]))
TYPES = ["date", "string", "integer", "double", "timestamp"]

# Made-up lines for the test, covering the odd cases the feeds carry.
CSV_LINES = [
    "d,name,n,x,t",
    "2020-03-01,Alpha,1,1.5,2020-03-01T17:00:00",
    "  3/7/2020 , Beta ,  07 , 2 ,2020-03-01 17:00:00",
    '03/07/2020,"Gamma, North",NULL,,03/07/2020 05:00:00 PM',
    '2020-03-02,"",  NULL ,.5,3/7/2020 12:00:00 AM\r',
    "",
    "\r",
    "2021-02-30,Delta,1,1,2021-01-01T00:00:00",
    "2020-03-02,Eps,NA,1,2021-01-01T00:00:00",
    "2020-03-02,Eps,99999999999,1,2021-01-01T00:00:00",
    "2020-03-02,Eps,1.0,1,2021-01-01T00:00:00",
    '2020-03-02,Eps,1,"41,5",2021-01-01T00:00:00',
    "2020-03-02,Eps,1,1",
    "2020-03-02,Eps,1,1,2021-01-01T00:00:00,extra",
    "31/12/2020,Eps,1,1,2021-01-01T00:00:00",
    "20210314,Eps,1,1,2021-01-01T00:00:00",
    "2020-03-02,Eps,1,1,2021-01-01T00:00:60",
    "2020-03-02,Eps,1,1,13/01/2021 01:00:00 PM",
    "2020-03-02,Eps,-5,1e3,2021-01-01T00:00:00",
    '2020-03-02,"Zeta ""Z""",-5,-1.25,2021-01-01T23:59:59',
    "d,name,n,x,t",
    "   ",
]


def _lines_df(spark, lines, file_name="p/raw/f.csv/a.csv"):
    return spark.createDataFrame(
        [(file_name, i + 1, line, dt.datetime(2021, 1, 1)) for i, line in enumerate(lines)],
        "file_name string, line_no bigint, line string, landed_at timestamp_ntz",
    )


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def test_csv_verdicts_match_rules(spark):
    tagged = tag_csv_lines(_lines_df(spark, CSV_LINES), CSV_SCHEMA)
    got = {r.line_no: r for r in tagged.collect()}
    expected = {}
    for i, line in enumerate(CSV_LINES[1:], start=2):
        p = brute.parse_csv_line(line, TYPES)
        if p is not None:
            expected[i] = p
    assert set(got) == set(expected)
    for line_no, (values, corrupted) in expected.items():
        row = got[line_no]
        assert row.Corrupted == corrupted, line_no
        assert [_norm(row[c]) for c in ("d", "name", "n", "x", "t")] == [_norm(v) for v in values], line_no


def test_csv_details(spark):
    rows = {r.line_no: r for r in tag_csv_lines(_lines_df(spark, CSV_LINES), CSV_SCHEMA).collect()}
    assert rows[3].name == "Beta" and rows[3].n == 7 and rows[3].d == dt.date(2020, 3, 7)
    assert rows[4].name == "Gamma, North" and rows[4].n is None and rows[4].x is None
    assert rows[4].t == dt.datetime(2020, 3, 7, 17, 0)
    assert rows[5].name == "" and rows[5].t == dt.datetime(2020, 3, 7, 0, 0) and rows[5].Corrupted is None
    assert rows[20].name == 'Zeta "Z"'
    assert rows[8].Corrupted == "2021-02-30,Delta,1,1,2021-01-01T00:00:00"
    assert all(rows[8][c] is None for c in ("d", "name", "n", "x", "t"))
    assert 6 not in rows and 7 not in rows  # blank lines give no row


def test_field_metadata_kept(spark):
    tagged = tag_csv_lines(_lines_df(spark, CSV_LINES), CSV_SCHEMA)
    assert tagged.schema["d"].metadata == {"name": "Day"}


def test_verdict_survives_projection_and_count(spark):
    tagged = tag_csv_lines(_lines_df(spark, CSV_LINES), CSV_SCHEMA)
    n_bad = corrupt_rows(tagged).count()
    assert corrupt_rows(tagged).select("n").count() == n_bad
    assert valid_rows(tagged).select("name").count() + n_bad == tagged.count()
    assert n_bad == sum(1 for v in tagged.collect() if v.Corrupted is not None)


def test_reason_columns(spark):
    tagged = tag_csv_lines(_lines_df(spark, CSV_LINES), CSV_SCHEMA, with_reason=True)
    rows = {r.line_no: r for r in tagged.collect()}
    assert (rows[13].reason, rows[13].field) == ("field_count", None)
    assert (rows[9].reason, rows[9].field) == ("type", "n")
    assert (rows[12].reason, rows[12].field) == ("type", "x")
    assert rows[2].reason is None


JSON_SCHEMA = with_marker(StructType([
    StructField("City", StringType(), False),
    StructField("Population", IntegerType(), False),
    StructField("DateCollected", DateType(), True, {"name": "Date Collected"}),
]))
JSON_FIELDS = [("City", "string"), ("Population", "integer"), ("DateCollected", "date")]

# Made-up city lines for the test.
JSON_LINES = [
    "[",
    '{"City": " Avon ", "Population": 5000, "DateCollected": "06/10/21"},',
    '{"City": "Bly", "Population": "NULL", "DateCollected": "6/1/21"}',
    '{"City": "Cor", "Population": 5.5, "DateCollected": "06/10/21"}',
    '{"City": "Cor", "Population": 5e3, "DateCollected": "06/10/21"}',
    '{"City": "Cor", "Population": 3000000000, "DateCollected": "06/10/21"}',
    '{"City": "Dee", "Population": 7, "Extra": [1]}',
    '[{"City": "Eld", "Population": 1, "DateCollected": "2/29/20"}, {"City": "Fen", "Population": 2}]',
    '{"City": "Gor", "Population": 1, "DateCollected": "2021-06-01"}',
    '{"City": "Hal", "Population": 1, "DateCollected": "02/30/21"}',
    '{"City": "Ida", "Population": "5000"}',
    '{"City": "Jun", "Populat',
    '{"city": "Kel", "Population": 3}',
    '{"City": null, "Population": null}',
    "",
    "  ,",
    "]",
]


def test_json_verdicts_match_rules(spark):
    for token in (None, "NULL"):
        tagged = tag_json_lines(_lines_df(spark, JSON_LINES, "t/raw/c.json/a.json"), JSON_SCHEMA, null_token=token)
        got = {(r.line_no, r.element): r for r in tagged.collect()}
        expected = {}
        for i, line in enumerate(JSON_LINES, start=1):
            for el, vals, bad in brute.parse_json_line(line, JSON_FIELDS, token):
                expected[(i, el)] = (vals, bad)
        assert set(got) == set(expected)
        for key, (vals, bad) in expected.items():
            row = got[key]
            assert row.corrupt == bad, key
            assert (row.Corrupted is not None) == bad, key
            assert [row.City, row.Population, row.DateCollected] == vals, key


def test_json_details(spark):
    rows = {(r.line_no, r.element): r for r in tag_json_lines(_lines_df(spark, JSON_LINES), JSON_SCHEMA).collect()}
    assert rows[(2, 1)].City == " Avon " and rows[(2, 1)].DateCollected == dt.date(2021, 6, 10)
    assert rows[(8, 2)].City == "Fen" and rows[(8, 2)].DateCollected is None
    assert rows[(3, 1)].corrupt and rows[(1, 1)].corrupt and rows[(17, 1)].corrupt and rows[(16, 1)].corrupt
    assert rows[(13, 1)].City is None and not rows[(13, 1)].corrupt
    nulls = {(r.line_no, r.element): r for r in tag_json_lines(_lines_df(spark, JSON_LINES), JSON_SCHEMA, null_token="NULL").collect()}
    assert not nulls[(3, 1)].corrupt and nulls[(3, 1)].Population is None
    assert nulls[(11, 1)].corrupt
