"""Stored tables: named Parquet tables with keyed, appending and replacing loads.

A table is created once by name in Spark's catalog and is found there by every later
session that shares the catalog. Its unique key is kept as a table property, since Parquet
has no unique constraint and no ``MERGE``; the loader sees to it:

* every load writes partitions named after its batch, by dynamic partition overwrite:
  a single one, or one for each day of a date column. Spark's writer publishes them when
  the job ends. A batch that is run again, for instance after a stop, replaces its own
  partitions and nothing else;
* a keyed load keeps the first row per key in load order (a grouped ``min`` over a struct,
  combined map-side, so a hot key never lands whole in one task) and removes keys that
  other batches have stored, reading only the key columns of the years it touches;
* surrogate ids continue after the largest one of the other batches.

One load at a time may write to a table. Provenance columns (source file, line, arrival
time) are stored beside the declared columns, so reports per delivered file stay possible.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators.numbering import number_rows
from daybook.session import small_tasks, written

BATCH = "batch"
YEAR = "part_year"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@dataclass(frozen=True)
class TableSpec:
    """Declared layout of a stored table.

    ``columns`` are the declared columns in order; ``key`` the unique key (or
    empty for an unkeyed table); ``nulls_equal`` whether a null key part
    equals another null (otherwise a row with a null key part matches nothing
    and is always inserted); ``id_column`` a surrogate id numbered in load
    order; ``extra`` provenance columns stored alongside; ``year_of`` a
    date column whose calendar year partitions the stored files, so loads
    and year reports read only the years they need.
    """

    columns: tuple[T.StructField, ...]
    key: tuple[str, ...] = ()
    nulls_equal: bool = False
    id_column: str | None = None
    extra: tuple[T.StructField, ...] = field(default=())
    year_of: str | None = None

    @property
    def declared_names(self) -> list[str]:
        names = [f.name for f in self.columns]
        return ([self.id_column] if self.id_column else []) + names

    @property
    def stored_schema(self) -> T.StructType:
        fields = ([T.StructField(self.id_column, T.LongType())] if self.id_column else [])
        fields += list(self.columns) + list(self.extra)
        if self.year_of:
            fields.append(T.StructField(YEAR, T.IntegerType()))
        return T.StructType([*fields, T.StructField(BATCH, T.StringType())])

    @property
    def partition_columns(self) -> list[str]:
        return [YEAR, BATCH] if self.year_of else [BATCH]

    @property
    def payload_names(self) -> list[str]:
        return [f.name for f in self.columns] + [f.name for f in self.extra]


@dataclass(frozen=True)
class LoadResult:
    """Counts of one load: rows offered, inserted and skipped."""

    batch: str
    offered: int
    inserted: int

    @property
    def skipped(self) -> int:
        return self.offered - self.inserted


def _of_batch(batch: str) -> Column:
    return (F.col(BATCH) == batch) | F.col(BATCH).endswith(f".{batch}")


class StoredTable:
    """The catalog table ``name`` (``schema.table``) with the layout of ``spec``."""

    def __init__(self, spark: SparkSession, name: str, spec: TableSpec):
        self.spark = spark
        self.name = name
        self.spec = spec

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create_if_absent(self) -> bool:
        """Create an empty table unless one exists; stored rows are kept.

        Returns True when the table was created now.
        """
        if self.exists():
            return False
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spec.stored_schema)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
                       f"PARTITIONED BY ({', '.join(self.spec.partition_columns)}) "
                       f"TBLPROPERTIES ('unique_key' = '{','.join(self.spec.key)}', "
                       f"'declared_columns' = '{','.join(self.spec.declared_names)}')")
        return True

    # -- reading ---------------------------------------------------------
    def stored_rows(self, year: int | None = None) -> DataFrame:
        """All stored columns (provenance included), of one year when given.

        On a year-partitioned table only that year's partitions are read.
        """
        self.create_if_absent()
        df = self.spark.table(self.name)
        if year is not None and self.spec.year_of:
            lo, hi = _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)
            date = F.col(self.spec.year_of)
            df = df.where((F.col(YEAR) == year) & (date >= F.lit(lo)) & (date < F.lit(hi)))
        return df

    def read(self, year: int | None = None) -> DataFrame:
        """The declared columns (of one year when given)."""
        return self.stored_rows(year).select(*self.spec.declared_names)

    def batch_rows(self, batch: str) -> DataFrame:
        """What one batch has stored."""
        return self.stored_rows().where(_of_batch(batch))

    # -- writing ---------------------------------------------------------
    def _publish(self, rows: DataFrame, batch: str, day: str | None) -> int:
        """Write the rows as the batch's partitions, in place of what they held; returns their number."""
        name = F.lit(batch) if day is None else F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(f".{batch}"))
        if day is not None and not self.spec.id_column:
            # Numbered rows lie in load order already. Others would give every task rows of
            # every day, and each task writes a file for each of its days.
            rows = rows.repartitionByRange(F.to_date(day), *self.spec.key)
        out = rows.withColumn(BATCH, name)
        if self.spec.year_of:
            out = out.withColumn(YEAR, F.year(self.spec.year_of))
        out = out.select(*[F.col(f.name).cast(f.dataType) for f in self.spec.stored_schema])
        conf = out.sparkSession.conf
        before = conf.get(OVERWRITE_MODE)
        conf.set(OVERWRITE_MODE, "dynamic")
        try:
            with small_tasks(out.sparkSession):
                out.write.mode("overwrite").insertInto(self.name)
        finally:
            conf.set(OVERWRITE_MODE, before)
        return self.batch_rows(batch).count()

    def _first_per_key(self, rows: DataFrame, order: list[str]) -> DataFrame:
        """The first row per key in load order, with the number of rows of that key."""
        key = list(self.spec.key)
        # A row with a null key part matches nothing unless nulls are equal; it
        # gets a group of its own, so one grouped pass handles every row.
        solo = F.lit(None).cast("long")
        if not self.spec.nulls_equal:
            complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
            solo = F.when(~complete, F.monotonically_increasing_id())
        ordered = order + [c for c in rows.columns if c not in key and c not in order]
        # Spark sorts the rows by key for this; with a hash in front it seldom compares texts.
        return (rows.withColumn("__solo", solo).groupBy(F.xxhash64(*key).alias("__hash"), *key, "__solo")
                .agg(F.min(F.struct(*ordered)).alias("__first"), F.count(F.lit(1)).alias("__rows"))
                .select(*key, *[F.col(f"__first.{c}").alias(c) for c in ordered if c not in key], "__rows"))

    def _stored_keys(self, batch: str, years: list[int | None]) -> DataFrame:
        """Keys that other batches have stored, in the given years (None for undated rows)."""
        keys = self.stored_rows().where(~_of_batch(batch))
        if self.spec.year_of:
            named = [y for y in years if y is not None]
            keep = F.col(YEAR).isin(*named) if named else F.lit(False)
            keys = keys.where(keep | F.col(YEAR).isNull() if None in years else keep)
        return keys.select(*[F.col(k).alias(f"__s_{k}") for k in self.spec.key])

    def insert_or_ignore(self, rows: DataFrame, order: list[str], batch: str | None = None,
                         day: str | None = None) -> LoadResult:
        """Insert the rows whose key is not stored yet; stored rows are never changed.

        Per key the first row in ``order`` wins. ``order`` names columns of the
        rows (stored as provenance or declared columns) that identify a row's
        position in load order. ``batch`` names the load, without dots; loading under
        a name again replaces what that load has stored. ``day`` names a column
        whose days become partitions of their own. The rows are read once.
        """
        spec = self.spec
        if not spec.key:
            raise ValueError("insert_or_ignore needs a keyed table; use append")
        self.create_if_absent()
        batch = batch or uuid.uuid4().hex
        payload = rows.select(*spec.payload_names)
        firsts = written(self.spark, self._first_per_key(payload, order), "first-rows")
        year = F.year(spec.year_of) if spec.year_of else F.lit(None).cast("int")
        per_year = firsts.groupBy(year).agg(F.sum("__rows")).collect()  # one row per calendar year

        def same(k: str) -> Column:
            a, b = F.col(k), F.col(f"__s_{k}")
            return a.eqNullSafe(b) if spec.nulls_equal else a == b

        fresh = firsts.join(self._stored_keys(batch, [y for y, _ in per_year]),
                            reduce(lambda x, y: x & y, [same(k) for k in spec.key]), "left_anti")
        fresh = fresh.select(*spec.payload_names)
        if spec.id_column:
            last = self.stored_rows().where(~_of_batch(batch)).agg(F.max(spec.id_column)).first()[0] or 0
            fresh = number_rows(fresh, [F.col(c).asc() for c in order], name=spec.id_column, start=last + 1)
        return LoadResult(batch, sum(n for _, n in per_year), self._publish(fresh, batch, day))

    def append(self, rows: DataFrame, batch: str | None = None, day: str | None = None) -> LoadResult:
        """Append every row; without the name of an earlier ``batch``, running it twice doubles the table."""
        self.create_if_absent()
        batch = batch or uuid.uuid4().hex
        inserted = self._publish(rows.select(*self.spec.payload_names), batch, day)
        return LoadResult(batch, inserted, inserted)

    def replace(self, rows: DataFrame) -> LoadResult:
        """Replace the table's contents and layout with ``rows``, duplicates kept.

        The rows are computed before the table is touched, so a failure while
        computing them leaves the old contents.
        """
        batch = uuid.uuid4().hex
        fresh = written(self.spark, rows.select(*self.spec.payload_names), "replacement").withColumn(BATCH, F.lit(batch))
        if self.spec.year_of:
            fresh = fresh.withColumn(YEAR, F.year(self.spec.year_of))
        fresh.write.mode("overwrite").format("parquet").partitionBy(*self.spec.partition_columns).saveAsTable(self.name)
        inserted = self.batch_rows(batch).count()
        return LoadResult(batch, inserted, inserted)


def table_layout(spark: SparkSession, name: str) -> DataFrame:
    """The declared columns of a table found by its name alone, with their types and missing values.

    One row per column: table_name, position, column_name, data_type, in_key, n_rows, n_nulls.
    """
    known = {r["key"]: r["value"].split(",") for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    table = spark.table(name)
    types = dict(table.dtypes)
    columns = known["declared_columns"]
    counts = table.agg(F.count(F.lit(1)).alias("n_rows"),
                       F.array(*[F.count_if(F.col(c).isNull()) for c in columns]).alias("nulls"))
    facts = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                               F.lit(types[c]).alias("data_type"), F.lit(c in known["unique_key"]).alias("in_key"))
                      for i, c in enumerate(columns)])
    return (counts.select("n_rows", "nulls", F.explode(facts).alias("fact"))
            .select(F.lit(name.split(".")[-1]).alias("table_name"), "fact.*", "n_rows",
                    F.element_at("nulls", F.col("fact.position")).alias("n_nulls")))
