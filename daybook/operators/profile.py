"""Table inspection: preview, shape, column types and missing-value counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.dates import parse_day_first_or_iso
from daybook.functions.numbers import is_decimal_text, is_whole_text
from daybook.functions.text import is_missing_token
from daybook.session import ensure_checkpoint_dir, small_tasks


def preview(df: DataFrame, order: list[Column], n: int = 5,
            position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based position.

    ``orderBy().limit(n)`` keeps only n rows per task before the final merge.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias(position), *df.columns)


def shown(title: str, report: DataFrame, rows: int = 20) -> DataFrame:
    """Compute a small report once, print its first rows and return it as computed.

    The result lies in the shared checkpoint folder, so reading it again costs no
    second pass over the data and it outlives lost executors.
    """
    ensure_checkpoint_dir(report.sparkSession)
    with small_tasks(report.sparkSession):
        computed = report.checkpoint()
    print(title)
    computed.show(rows, truncate=False)
    return computed


def table_shape(df: DataFrame, stage: str | None = None) -> DataFrame:
    """One row: row count (a distributed count) and column count."""
    cols = [F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_cols")]
    if stage is not None:
        cols = [F.lit(stage).alias("stage")] + cols
    return df.agg(*cols)


def column_types(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: 1-based position, name and Spark SQL type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


VALUE_KINDS = ("missing", "whole", "decimal", "date", "text")


def value_kind(text: str) -> Column:
    """What a delivered text holds: one of ``VALUE_KINDS``."""
    return (F.when(is_missing_token(text), "missing").when(is_whole_text(text), "whole")
            .when(is_decimal_text(text), "decimal").when(parse_day_first_or_iso(text).isNotNull(), "date")
            .otherwise("text"))


def infer_types(lines: DataFrame, fields: dict[str, str], by: list[str]) -> DataFrame:
    """The narrowest type of each text column, per group of lines, found in one pass.

    ``fields`` maps columns to the names to report. One row per group and field: data_type
    (bigint, double, date or string) and how many values are missing, whole, decimal, date
    and text. A single value of another kind makes a column a string; missing ones don't
    count.
    """
    kinds = lines.select(*by, *[value_kind(c).alias(f"kind{i}") for i, c in enumerate(fields)])
    counts = kinds.groupBy(*by).agg(*[
        F.struct(F.lit(name).alias("field"), *[F.count_if(F.col(f"kind{i}") == k).alias(f"n_{k}") for k in VALUE_KINDS])
        .alias(f"field{i}") for i, name in enumerate(fields.values())])
    rows = counts.select(*by, F.inline(F.array(*[f"field{i}" for i in range(len(fields))])))
    numbers, dates = F.col("n_whole") + F.col("n_decimal"), F.col("n_date")
    data_type = (F.when((F.col("n_text") > 0) | ((numbers > 0) == (dates > 0)), "string").when(dates > 0, "date")
                 .when(F.col("n_decimal") > 0, "double").otherwise("bigint"))
    return rows.select(*by, "field", data_type.alias("data_type"), *[f"n_{k}" for k in VALUE_KINDS])
