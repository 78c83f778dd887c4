"""Repair of quarantined records, and publishing without a gap."""

import re
from collections import Counter

import pytest
from brute import CONVERT, field_value, parse_csv_line, split_fields
from pyspark.sql.types import StructType

from tidelake import lake
from tidelake.plans import ingest, repair
from tidelake.publishing import Output, Publisher
from tidelake.sources.feeds import CSV_DATASETS, DatasetSpec


def plain_repair(line, types):
    """The record's values after repair, or None while it stays corrupt."""
    raw = split_fields(line)
    if len(raw) != len(types):
        return None
    fixed = []
    for r, kind in zip(raw, types):
        text = field_value(r)
        if text is not None and CONVERT[kind](text) is None:
            if kind == "integer":
                text = None if text.lower() in ("na", "n/a", "-", "unknown") else re.sub(r"\.0+$", "", text)
            elif kind == "double":
                text = text.replace(",", ".")
            elif m := re.match(r"([0-9]{4})([0-9]{2})([0-9]{2})(?![0-9])", text):
                text = "-".join(m.groups()) + text[m.end():]
            elif m := re.match(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?![0-9])", text):
                text = f"{m[3]}-{int(m[2]):02}-{int(m[1]):02}" + text[m.end():]
            r = "" if text is None else '"' + text.replace('"', '""') + '"'
        fixed.append(r)
    values, bad = parse_csv_line(",".join(fixed), types)
    return None if bad else values


def test_repaired_records_equal_those_of_a_plain_version(spark, data_dir):
    folder = str(data_dir / "odd")
    found = {(r.file_name, r.line_no): r for r in repair.error_zone_repair(spark, folder).collect()}
    moved = 0
    for spec in CSV_DATASETS:
        stored = ingest.stored_schema(spark, folder, spec)
        types = [f.dataType.typeName() for f in stored.data_fields]
        names = [f.name for f in stored.data_fields]
        tagged = ingest.tagged_feed(spark, folder, spec)
        errors, left = ingest.corrupt_rows(tagged).collect(), Counter()
        for row in errors:
            values = plain_repair(row.Corrupted, types)
            got = found.pop((row.file_name, row.line_no))
            assert got.repaired == (values is not None) and got.dataset == spec.name
            if values:
                known = dict(zip(names, values))
                day = known.get("date", known.get("Date"))
                day = day.date() if hasattr(day, "date") else day
                assert (got.day, got.cases) == (day, known.get("cases", known.get("TotalPositiveCases")))
                moved += 1
            else:
                left[row.Corrupted] += 1
        assert Counter(r.Corrupted for r in spark.table(f"default.{spec.error_name}").collect()) == left
        assert spark.table(f"default.{spec.name}").count() == tagged.count() - sum(left.values())
    assert not found and moved > 100


STOCK = DatasetSpec("stock_levels", "shop", "", "csv")


@pytest.fixture
def stock(spark):
    schema = StructType.fromDDL("item string, n int")
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(["h", "nut,5", "bolt,7.0", "nail,many"], 1)], "file_name string, line_no bigint, line string")
    return lines, ingest.StoredSchema(STOCK.name, 1, schema)


def contents(spark):
    return [sorted(tuple(r) for r in spark.table(f"default.{o.name}").select(c, "n").collect()) for o, c in zip(repair.zones(STOCK), ("item", "Corrupted"))]


BEFORE = [[("nut", 5)], [("bolt,7.0", None), ("nail,many", None)]]
AFTER = [[("bolt", 7), ("nut", 5)], [("nail,many", None)]]


def test_repair_survives_a_stop_at_any_point(spark, tmp_path, stock, monkeypatch):
    lines, schema = stock
    publisher = Publisher(spark, str(tmp_path))
    repair.publish_zones(publisher, lines, schema, STOCK)
    assert contents(spark) == BEFORE

    def stop():
        raise repair.Stopped

    with pytest.raises(repair.Stopped):  # all written, nothing shown
        repair.repair_zone(publisher, schema, STOCK, before_switch=stop)
    assert contents(spark) == BEFORE

    show = Publisher._show

    def only_first(self, output, run, frame):
        if output.zone == lake.ERROR:
            stop()
        show(self, output, run, frame)

    monkeypatch.setattr(Publisher, "_show", only_first)
    with pytest.raises(repair.Stopped):  # between the two tables
        repair.repair_zone(publisher, schema, STOCK)
    assert contents(spark) == [AFTER[0], BEFORE[1]]
    monkeypatch.undo()
    for _ in range(2):  # a new process finishes it, and another repair finds nothing more
        repair.repair_zone(Publisher(spark, str(tmp_path)), schema, STOCK)
        assert contents(spark) == AFTER


def test_a_query_begun_before_a_run_reads_all_of_the_old_rows(spark, tmp_path):
    publisher, output = Publisher(spark, str(tmp_path)), Output("shop", "canonical", "numbers")
    name = "default.numbers"
    publisher.publish({output: spark.range(100)})
    begun = spark.table(name)
    begun.schema
    publisher.publish({output: spark.range(100, 150)})
    assert begun.count() == 100 and spark.table(name).count() == 50
    publisher.publish({output: spark.range(7)})
    assert spark.table(name).count() == 7
    folders = list((tmp_path / "shop/canonical/numbers").iterdir())
    assert len(folders) == 2  # the one shown and the one before


def test_runs_shown_without_gap(spark, data_dir):
    rows = {(r.run, r.zone): (r.rows, r.last_day) for r in repair.publish_without_gap(spark, str(data_dir / "sf0.001")).collect()}
    assert len(rows) == 6 and all(rows[1, z] == rows[2, z] and rows[3, z][0] > rows[1, z][0] for z in ("canonical", "error"))


def test_a_table_whose_files_the_catalog_owns_is_refused(spark, tmp_path):
    spark.range(3).write.mode("overwrite").saveAsTable("owned_numbers")
    with pytest.raises(ValueError, match="not an external table"):
        lake.publish_table(spark, "owned_numbers", str(tmp_path), spark.range(1).schema)
    assert spark.table("owned_numbers").count() == 3
