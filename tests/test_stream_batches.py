"""Micro-batches are written as partitions of their own."""

from tidelake.streaming import jobs


def test_a_batch_is_written_by_the_tasks_that_have_its_rows(spark, tmp_path):
    path = f"{tmp_path}/out"
    for rows, batch_id in ((30, 0), (60, 1), (30, 1)):  # the second batch comes again, with other rows
        jobs._append_batch(spark.range(0, rows, 1, 3), path, batch_id)
    written = spark.read.parquet(path)
    assert {(r.batch_id, r["count"]) for r in written.groupBy("batch_id").count().collect()} == {(0, 30), (1, 30)}
    assert len(written.inputFiles()) == 6


def test_a_batch_without_rows_leaves_the_others_readable(spark, tmp_path):
    path = f"{tmp_path}/out"
    jobs._append_batch(spark.range(0), path, 0)
    jobs._append_batch(spark.range(5), path, 1)
    assert spark.read.parquet(path).count() == 5
