"""Session helpers: the shared working folder and fresh locations inside it.

Jobs that store tables or cut lineage write below the folder the cluster names
in ``spark.checkpoint.dir``. When a session has none (a laptop, a test), one is
set below the session's warehouse folder, never in a machine-local temp folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Delivered lines take a few bytes each in Parquet, so a read of 128 MB holds tens of millions.
# 4 MB are about a million; small files are still read four at a time.
TASK_SIZES = {"spark.sql.files.maxPartitionBytes": "4m", "spark.sql.files.openCostInBytes": "1m",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
# Spark joins small parts of a shuffle up to that size but splits no large ones, so shuffles begin with many.
SHUFFLE_PARTS = 1000


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder); only
    when both are unset does it set one below ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = _join(warehouse, "_daybook_work")
    sc.setCheckpointDir(root)
    return root


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work root, for one run of one job."""
    return _join(work_root(spark), "daybook", f"{label}-{uuid.uuid4().hex[:12]}")


def fresh_table(spark: SparkSession, name: str) -> str:
    """A full name for a table ``name`` in a new schema, whose files lie below the work root."""
    schema = f"daybook_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{_join(work_root(spark), 'daybook', schema)}'")
    return f"{schema}.{name}"


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside read and shuffle in small pieces, so what a task sorts doesn't grow with the tables."""
    parts = max(SHUFFLE_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sizes = TASK_SIZES | {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts)}
    before = {k: spark.conf.get(k, None) for k in sizes}
    for k, size in sizes.items():
        spark.conf.set(k, size)
    try:
        yield
    finally:
        for k, size in before.items():
            if size is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, size)


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, kept as files below the work root and read back by ``spark``."""
    path = fresh_location(spark, label)
    with small_tasks(df.sparkSession):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    work_root(spark)
