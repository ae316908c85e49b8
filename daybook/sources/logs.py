"""Delivered-line tables: one row per data line of a delivered CSV file.

Each kind of log has the same provenance columns (``source_file``, ``line_no``,
``received_at``) and the record's fields exactly as typed. Reading always uses
an explicit schema so nothing is inferred or coerced on the way in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROVENANCE = (
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
)


CARRIED = ("Source_File", "Line_No", "Received_At")


@dataclass(frozen=True)
class LogKind:
    """Layout of one kind of delivered file.

    ``csv_header`` is the header line of the delivered CSV; ``fields`` are the
    matching table columns, in the same order. With ``carried`` the files hold
    lines collected from other files: each line names its own file, line number
    and arrival time in further columns (``CARRIED``).
    """

    table: str
    csv_header: tuple[str, ...]
    fields: tuple[T.StructField, ...]
    carried: bool = False

    @property
    def schema(self) -> T.StructType:
        return T.StructType(list(PROVENANCE) + list(self.fields))

    @property
    def csv_schema(self) -> T.StructType:
        """Schema of a delivered CSV file: the fields under their header names."""
        return T.StructType([T.StructField(h, f.dataType) for h, f in
                             zip(self.csv_header, self.fields)] + self._carried_fields())

    @property
    def text_csv_schema(self) -> T.StructType:
        """All-text schema of a delivered CSV file."""
        return T.StructType([T.StructField(h, T.StringType()) for h in self.csv_header]
                            + self._carried_fields())

    def _carried_fields(self) -> list[T.StructField]:
        return [T.StructField(h, T.StringType()) for h in CARRIED] if self.carried else []


def _text(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


def _double(name: str) -> T.StructField:
    return T.StructField(name, T.DoubleType())


INCIDENTS = LogKind(
    table="incident_log",
    csv_header=("Date", "System", "Incident_Type", "Count"),
    fields=(_text("date_text"), _text("system"), _text("incident_type"), _text("count_text")),
)

DELAYS = LogKind(
    table="delay_log",
    csv_header=("Date", "Corridor", "Delay_Type", "Minutes_Delayed"),
    fields=(_text("date_text"), _text("corridor"), _text("delay_type"), _text("minutes_text")),
)

SALES = LogKind(
    table="sales_log",
    csv_header=("Date", "Product", "Quantity", "Price", "Total"),
    fields=(_text("date_text"), _text("product"), _double("quantity"), _double("price"),
            _double("total")),
)


def load_order() -> list[Column]:
    """Load order of delivered lines: arrival time, then file name, then line."""
    return [F.col("received_at").asc(), F.col("source_file").asc(), F.col("line_no").asc()]


def load_order_struct() -> Column:
    """Load order as one comparable struct, for ``min`` and ``min_by``."""
    return F.struct(F.col("received_at"), F.col("source_file"), F.col("line_no"))


def read_log(spark: SparkSession, tables_dir: str, kind: LogKind) -> DataFrame:
    """Read a delivered-line table from ``tables_dir/<table>.parquet``."""
    path = f"{tables_dir.rstrip('/')}/{kind.table}.parquet"
    return spark.read.schema(kind.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read any Parquet table stored as ``tables_dir/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
