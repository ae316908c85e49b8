"""Where jobs write."""

from __future__ import annotations

from pyspark.sql import functions as F

from daybook.session import fresh_location, work_root, written


def test_work_root_follows_the_session(spark):
    root = work_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a, b = fresh_location(spark, "x"), fresh_location(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_tasks_stay_small_when_a_table_has_many_files(spark):
    path = fresh_location(spark, "many-files")
    spark.range(0, 400, 1, 40).write.parquet(path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    tasks = written(spark, spark.read.parquet(path).select("id", F.spark_partition_id().alias("task")), "tasks")
    assert tasks.count() == 400
    assert tasks.select("task").distinct().count() >= 10  # a file counts as 1 MB at least, a task takes 4 MB
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == size


def test_tasks_stay_small_when_the_session_shuffles_into_few_parts(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        text = F.concat(*[F.sha2(F.concat("id", F.lit(f" {i}")), 256) for i in range(4)])
        rows = spark.range(400_000).select("id", text.alias("text")).repartition("id")  # about 60 MB
        tasks = written(spark, rows.select("id", F.length("text").alias("n"), F.spark_partition_id().alias("task")), "tasks")
        assert tasks.count() == 400_000
        assert tasks.select("task").distinct().count() > 2
        assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
