"""Dense, gap-free row numbers in a global order.

Rows are range-partitioned on the order (so a hot value is spread over several
partitions by the other order columns), sorted within each partition, given a
local index and written once to the shared work folder. One small table of
per-partition counts (one row per partition, so its size is bounded by the
partition count, not by the data) turns local indexes into global positions.
Because the ranged rows are read back from files, a lost executor cannot move
a row to another partition between the count and the numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import fresh_location, small_tasks

_PID = "__pid"
_SEQ = "__seq"
_OFF = "__off"


def number_rows(df: DataFrame, order: list[Column], name: str = "position",
                start: int = 0) -> DataFrame:
    """Add ``name`` = start, start+1, … following ``order``.

    Rows that tie on the whole order are numbered in any order among
    themselves, so the order should identify rows.
    """
    part = F.spark_partition_id()
    path = fresh_location(df.sparkSession, "numbered")
    with small_tasks(df.sparkSession):
        ranged = (df.repartitionByRange(*order)
                  .sortWithinPartitions(*order)
                  .withColumn(_PID, part)
                  .withColumn(_SEQ, F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)))
        ranged.write.parquet(path)
    held = df.sparkSession.read.schema(ranged.schema).parquet(path)
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n")).select(
        _PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFF))
    return held.join(F.broadcast(offsets), _PID).select(
        (F.lit(start).cast("long") + F.col(_OFF) + F.col(_SEQ)).alias(name), *df.columns)


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based rank as an int column, by :func:`number_rows`."""
    out = number_rows(df, order, name=name, start=1)
    return out.withColumn(name, F.col(name).cast("int"))
