"""Writes, tables, reruns and partition overwrite of the ingest jobs."""

import pytest
from pyspark.sql import functions as F

from tidelake import lake
from tidelake.operators.merge import upsert_partitions
from tidelake.plans import ingest, inventory
from tidelake.sources import feeds
from tidelake.sources.feeds import COUNTIES, CSV_DATASETS, NATIONAL, STATES, DatasetSpec


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_ingest_writes_both_zones_and_tables(spark, folder, tmp_path):
    stored = ingest.stored_schema(spark, folder, STATES)
    res = ingest.ingest_dataset(spark, feeds.read_feed(spark, folder, STATES), stored, STATES, str(tmp_path))
    tagged = ingest.tagged_feed(spark, folder, STATES)
    canonical = spark.read.parquet(res.canonical_path)
    assert canonical.columns == [f.name for f in stored.data_fields]
    assert canonical.count() == tagged.where(F.col("Corrupted").isNull()).count()
    assert spark.read.parquet(res.error_path).count() == tagged.where(F.col("Corrupted").isNotNull()).count()
    assert res.canonical_path.endswith("us/canonical/covid_us_states.parquet")
    assert res.error_path.endswith("us/error/covid_us_states_err.parquet")
    assert spark.table("covid_us_states").count() == canonical.count()
    assert spark.table("covid_us_states_err").count() == spark.read.parquet(res.error_path).count()


def test_empty_error_zone_is_written(spark, folder, tmp_path):
    stored = ingest.stored_schema(spark, folder, STATES)
    clean = ingest.valid_rows(ingest.tagged_feed(spark, folder, STATES, keep=("file_name", "line_no", "landed_at")))
    lines = feeds.read_feed(spark, folder, STATES).join(clean.select("file_name", "line_no"), ["file_name", "line_no"], "left_semi")
    res = ingest.ingest_dataset(spark, lines, stored, STATES, str(tmp_path))
    err = spark.read.parquet(res.error_path)
    assert err.count() == 0 and "Corrupted" in err.columns


def test_national_valid_rows_never_in_error_zone(spark, folder, tmp_path):
    res = ingest.ingest_dataset(spark, feeds.read_feed(spark, folder, NATIONAL), ingest.stored_schema(spark, folder, NATIONAL), NATIONAL, str(tmp_path))
    assert spark.read.parquet(res.error_path).where(F.col("Corrupted").isNull()).count() == 0


def test_duplicate_table_names_rejected_before_writing(spark, folder, tmp_path):
    clash = DatasetSpec("covid_us_states_err", "us", "state_feed", "csv")
    with pytest.raises(ValueError):
        ingest.ingest_all(spark, folder, str(tmp_path), [STATES, clash])
    assert not any(tmp_path.iterdir())


def test_rerun_after_stop_equals_clean_run(spark, folder):
    counts = {(r.dataset, r.zone): r.rows for r in ingest.ingest_rerun_after_stop(spark, folder, stop_after_writes=4).collect()}
    clean = {r.dataset: (r.valid_rows, r.corrupt_rows) for r in ingest.ingest_all_products(spark, folder).collect()}
    for name, (valid, bad) in clean.items():
        assert counts[(name, "canonical")] == valid
        assert counts[(name, "error")] == bad


def test_all_products_law(spark, folder):
    got = {r.dataset: r for r in ingest.ingest_all_products(spark, folder).collect()}
    for spec in CSV_DATASETS:
        lines = feeds.read_feed(spark, folder, spec)
        skipped = lines.where((F.col("line_no") == 1) | (F.regexp_replace("line", r"\r$", "") == "")).count()
        assert got[spec.name].valid_rows + got[spec.name].corrupt_rows == lines.count() - skipped


def test_partition_overwrite_keeps_untouched_dates(spark, folder):
    out = ingest.ingest_county_partitions(spark, folder, second_batch_from="2021-06-01")
    valid = ingest.valid_rows(ingest.tagged_feed(spark, folder, COUNTIES, keep=("file_name", "line_no", "landed_at")))
    second = valid.where(F.col("landed_at") >= F.lit("2021-06-01").cast("timestamp_ntz"))
    second_dates = {r.date for r in second.select("date").distinct().collect()}
    expected = valid.where(~F.col("date").isin(list(d for d in second_dates if d is not None)) & ~(F.col("date").isNull() & F.lit(None in second_dates)))
    expected = expected.unionByName(second)
    cols = [c for c in out.columns]
    assert sorted(map(tuple, out.select(*cols).collect()), key=str) == sorted(map(tuple, expected.select(*cols).collect()), key=str)


def test_upsert_equals_latest_per_key(spark, folder):
    got = ingest.canonical_county_upsert(spark, folder, batches=3)
    valid = ingest.valid_rows(ingest.tagged_feed(spark, folder, COUNTIES, keep=("file_name", "line_no", "landed_at"))).where(F.col("date").isNotNull())
    keyed = valid.withColumn("_k", F.when(F.col("fips").isNull(), F.col("state")))
    from tidelake.operators.series import latest_per_key
    exp = latest_per_key(keyed, ["fips", "_k", "date"]).select(*got.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, exp.collect()), key=str)


def test_publish_rejects_bad_names(spark, tmp_path):
    with pytest.raises(ValueError):
        lake.check_table_name("a-b")


def test_another_run_changes_no_stored_row(spark, folder, tmp_path):
    root = str(tmp_path)
    first = ingest.ingest_all(spark, folder, root)
    before = {r.canonical_path: sorted(map(tuple, spark.read.parquet(r.canonical_path).collect()), key=str) for r in first}
    errors = {r.error_path: spark.read.parquet(r.error_path).count() for r in first}
    again = ingest.ingest_all(spark, folder, root)
    for r in again:
        assert sorted(map(tuple, spark.read.parquet(r.canonical_path).collect()), key=str) == before[r.canonical_path]
        assert spark.read.parquet(r.error_path).count() == errors[r.error_path]


def test_views_and_tables_show_the_canonical_rows(spark, folder, tmp_path):
    for result in ingest.ingest_all(spark, folder, str(tmp_path), [STATES, NATIONAL]):
        rows = spark.read.parquet(result.canonical_path)
        view = spark.sql(f"SELECT * FROM {result.spec.name}")  # a session view comes before a table of its name
        assert view.columns == rows.columns == spark.table(result.canonical_table).columns
        for shown in (view, spark.table(result.canonical_table)):
            assert shown.count() == rows.count() and shown.exceptAll(rows).isEmpty()


def test_an_ingest_parses_each_line_once(spark, folder, tmp_path):
    result = ingest.ingest_dataset(spark, feeds.read_feed(spark, folder, STATES), ingest.stored_schema(spark, folder, STATES), STATES, str(tmp_path))
    plan = result.tagged._jdf.queryExecution().toString()
    assert "state_feed" not in plan and "regexp" not in plan.lower()
    assert not spark._jsparkSession.sharedState().cacheManager().numCachedEntries()


def test_a_given_lake_root_is_used_as_it_is(spark, folder, tmp_path):
    spark.conf.set(lake.LAKE_ROOT_CONF, str(tmp_path))
    try:
        for _ in range(2):
            ingest.ingest_us_national(spark, folder)
    finally:
        spark.conf.unset(lake.LAKE_ROOT_CONF)
    assert sorted(p.name for p in (tmp_path / "us").iterdir()) == ["canonical", "error"]
    assert spark.table("default.covid_us").count() == spark.read.parquet(f"{tmp_path}/us/canonical/covid_us.parquet").count() > 0


def test_file_rows_come_from_footers(spark, tmp_path):
    root = str(tmp_path)
    spark.range(0, 1000, 1, 3).write.parquet(f"{root}/shop/canonical/nuts and bolts.parquet")
    spark.range(0).write.parquet(f"{root}/shop/error/nuts_err.parquet")
    found = inventory.file_rows(spark, root)
    assert "ReadSchema: struct<>" in found._jdf.queryExecution().executedPlan().toString()
    rows = [(r.product, r.zone, r.dataset, r.rows) for r in found.collect()]
    assert sorted(rows) == [("shop", "canonical", "nuts and bolts", 333)] * 2 + [("shop", "canonical", "nuts and bolts", 334), ("shop", "error", "nuts_err", 0)]
    assert all((tmp_path / r.file).stat().st_size == r.bytes for r in found.collect())


def test_merge_works_out_a_batch_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def month_of(day):
        read.add(1)
        return day // 100

    rows = lambda *r: spark.createDataFrame(r, "place int, day int, cases int, landed_at int, file_name string, line_no int").repartition(1)
    dated = lambda df: df.withColumn("month", F.udf(month_of, "int")("day"))
    target = str(tmp_path / "merged")
    upsert_partitions(spark, target, dated(rows((1, 101, 5, 1, "a", 1), (1, 101, 6, 2, "b", 1), (2, 201, 7, 1, "a", 2))), ["place", "day", "month"], "month")
    before = read.value
    upsert_partitions(spark, target, dated(rows((1, 101, 8, 3, "c", 1), (3, 102, 9, 3, "c", 2), (1, 101, 4, 0, "c", 3))), ["place", "day", "month"], "month")
    assert read.value - before == 3
    assert sorted(spark.read.parquet(target).select("place", "day", "cases").collect()) == [(1, 101, 8), (2, 201, 7), (3, 102, 9)]
