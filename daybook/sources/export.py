"""CSV export of small, ordered report results and of whole tables by year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Empty text is written quoted and null as nothing. A line break, a backslash and outer
# white space survive because fields are quoted and only a doubled quote is special.
_EXACT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str, columns: dict[str, str],
               order: list[Column]) -> str:
    """Write ``df`` as one CSV file with a header, rows in ``order``, no index.

    ``columns`` maps result columns to header names, in output order. Meant for
    bounded results such as a top-k list: the rows are gathered into a single
    sorted partition so the folder holds exactly one data file. The folder
    must not exist yet: an export never replaces files it did not write.
    Returns the folder written.
    """
    ordered = df.orderBy(*order).select(*[F.col(c).alias(h) for c, h in columns.items()])
    (ordered.coalesce(1).write.mode("errorifexists")
     .option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    return path


def export_by_year(df: DataFrame, path: str, date: str, rows_per_file: int = 1_000_000) -> str:
    """Write every row of ``df`` to CSV files in one folder per calendar year of ``date``.

    ``path`` must not exist yet: an export never replaces or deletes files. Returns it.
    """
    (df.withColumn("year", F.year(date)).write.partitionBy("year").options(**_EXACT)
     .option("maxRecordsPerFile", rows_per_file).mode("errorifexists").csv(path))
    return path


def read_exported_years(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An export read back: year, then the columns of ``schema``.

    Fields can hold line breaks, so each file is read by one task; their size is bounded.
    """
    stored = T.StructType([*schema, T.StructField("year", T.IntegerType())])
    rows = spark.read.schema(stored).options(**_EXACT, nullValue="\x00", multiLine="true").csv(path)
    return rows.select("year", *[f.name for f in schema])
