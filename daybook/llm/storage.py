"""Written intermediate tables in the shared work folder.

Operators that use an intermediate result more than once write it as Parquet
below the folder named by ``spark.checkpoint.dir``: it is computed once, its
columns can be pruned on reading, and it outlives lost executors. The tables
of a run may be deleted once that run's result has been written.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import fresh_location

ROW = "_row"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back."""
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that only a few texts are unpacked at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``_row`` number; it is only stable once the result is :func:`saved`."""
    return df.withColumn(ROW, F.monotonically_increasing_id())


def content_keys(docs: DataFrame) -> list[Column]:
    """Two hashes over all columns, ``_k1`` and ``_k2``, that tell rows apart by content."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return [F.xxhash64(F.lit(n), *columns).alias(f"_k{n}") for n in (1, 2)]


def chosen_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose keys ``chosen`` (_k1, _k2, copies) names, so many times each.

    Rows that are equal in every column are one row here. Only identifiers are
    stored on the way, never a second copy of the documents.
    """
    keyed = docs.select(*content_keys(docs), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    once = keyed.join(chosen, ["_k1", "_k2"]).dropDuplicates(["_k1", "_k2"])
    return once.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
