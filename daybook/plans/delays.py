"""The transport-delay job and its reports.

Delay lines keep every row: an unreadable date stays null, a missing corridor
or type becomes ``UNKNOWN`` and missing minutes 0. The keyed table
``(delay_date, corridor, delay_type)`` treats a null date as equal to another
null, so a rerun inserts nothing. Each public function with the signature
``(spark, tables_dir)`` reads ``delay_log`` from ``tables_dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.dates import in_year, parse_day_first_or_iso
from daybook.functions.numbers import is_decimal_text
from daybook.functions.text import is_missing_token
from daybook.operators.increments import load_by_arrival_day
from daybook.operators import clean as C
from daybook.operators import reports as R
from daybook.operators.profile import preview, shown, table_shape
from daybook.session import fresh_location, fresh_table
from daybook.sources.export import export_csv
from daybook.sources.logs import DELAYS, load_order, load_order_struct, read_log, read_table
from daybook.sources.tables import LoadResult, StoredTable, TableSpec

REPORT_YEAR = 2025
TOP_CORRIDORS = 5
ORDER = ["received_at", "source_file", "line_no"]

DELAY_TABLE = TableSpec(
    columns=(T.StructField("delay_date", T.DateType()),
             T.StructField("corridor", T.StringType()),
             T.StructField("delay_type", T.StringType()),
             T.StructField("minutes", T.LongType())),
    key=("delay_date", "corridor", "delay_type"),
    nulls_equal=True,
    extra=(T.StructField("source_file", T.StringType()),
           T.StructField("line_no", T.LongType()),
           T.StructField("received_at", T.TimestampNTZType())),
    year_of="delay_date",
)


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, tables_dir, DELAYS)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_delays(lines(spark, tables_dir))


def delay_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered delay line, cleaned; undated lines keep a null date."""
    return cleaned(spark, tables_dir).select(*C.DELAY_CLEAN_COLUMNS)


def missing_before(raw: DataFrame) -> DataFrame:
    checks = {
        "date": parse_day_first_or_iso("date_text").isNull(),
        "corridor": F.col("corridor").isNull(),
        "delay_type": is_missing_token("delay_type"),
        "minutes": is_missing_token("minutes_text") | ~is_decimal_text("minutes_text"),
    }
    return C.missing_counts(raw, checks, "before")


def missing_after(clean: DataFrame) -> DataFrame:
    checks = {"date": F.col("delay_date").isNull(), "corridor": F.col("corridor").isNull(),
              "delay_type": F.col("delay_type").isNull(), "minutes": F.col("minutes").isNull()}
    return C.missing_counts(clean, checks, "after")


def delay_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per field before and after filling."""
    raw = lines(spark, tables_dir)
    return missing_before(raw).unionByName(missing_after(C.clean_delays(raw)))


def delay_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five delivered lines in load order, with the table's shape on each row."""
    raw = lines(spark, tables_dir)
    head = preview(raw, load_order(), 5).select("position", "date_text", "corridor",
                                                  "delay_type", "minutes_text")
    return head.crossJoin(table_shape(raw))


def delay_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per normalised delay type over all cleaned lines, in type order."""
    return R.totals_in_key_order(cleaned(spark, tables_dir), "delay_type", "minutes")


def delay_distinct_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised delay types in order of first appearance."""
    return R.distinct_in_first_order(cleaned(spark, tables_dir), "delay_type",
                                     load_order_struct())


def delay_monthly_2025(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per observed month of 2025."""
    return R.monthly_totals(cleaned(spark, tables_dir), "delay_date", "minutes", REPORT_YEAR)


def delay_month_calendar_2025(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve months of 2025, zero where there is no data."""
    return R.month_calendar(cleaned(spark, tables_dir), "delay_date", "minutes", REPORT_YEAR)


def delay_resampled_2025(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of 2025 from the first to the last observed one, zero in gaps."""
    return R.monthly_resampled(cleaned(spark, tables_dir), "delay_date", "minutes", REPORT_YEAR)


# -- stored table ------------------------------------------------------------

def delay_table(spark: SparkSession, name: str) -> StoredTable:
    return StoredTable(spark, name, DELAY_TABLE)


def load_keyed(table: StoredTable, clean: DataFrame) -> LoadResult:
    return table.insert_or_ignore(clean, ORDER)


def _loaded_table(spark: SparkSession, tables_dir: str) -> tuple[StoredTable, LoadResult]:
    table = delay_table(spark, fresh_table(spark, "delays"))
    result = load_keyed(table, cleaned(spark, tables_dir))
    return table, result


def delay_load_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed delay table after one load into an empty table."""
    return _loaded_table(spark, tables_dir)[0].read()


def load_report_row(spark: SparkSession, first: LoadResult, rerun: LoadResult) -> DataFrame:
    return spark.createDataFrame(
        [(first.offered, first.inserted, first.skipped, rerun.inserted)],
        "offered bigint, inserted bigint, skipped bigint, inserted_on_rerun bigint")


def delay_load_by_arrival_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table after loading the delay files one arrival day at a time."""
    table = delay_table(spark, fresh_table(spark, "delays"))
    load_by_arrival_day(lines(spark, tables_dir), C.clean_delays, table, ORDER)
    return table.read()


def delay_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows offered, inserted and skipped by a load into an empty table, and by a rerun."""
    table, first = _loaded_table(spark, tables_dir)
    rerun = load_keyed(table, cleaned(spark, tables_dir))
    return load_report_row(spark, first, rerun)


def year_total(stored: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    return R.year_total(stored, "delay_date", "minutes", year)


def top_corridors(stored: DataFrame, year: int = REPORT_YEAR,
                  k: int = TOP_CORRIDORS) -> DataFrame:
    return R.top_k(stored.where(in_year("delay_date", year)), "corridor", "minutes", k)


def delay_year_total_2025(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored minutes of 2025."""
    return year_total(_loaded_table(spark, tables_dir)[0].read(REPORT_YEAR))


def delay_top5_corridors_2025(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five corridors with the most stored minutes in 2025, also exported as CSV."""
    top = shown(f"Top corridors of {REPORT_YEAR}",
                top_corridors(_loaded_table(spark, tables_dir)[0].read(REPORT_YEAR)))
    export_csv(top, fresh_location(spark, "delay-top5"),
               {"corridor": "Corridor", "total": "Total"}, [F.col("rank").asc()])
    return top


def delay_corridor_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corridor's stored 2025 minutes, ranked."""
    stored = _loaded_table(spark, tables_dir)[0].read(REPORT_YEAR)
    return R.ranked_totals(stored.where(in_year("delay_date", REPORT_YEAR)), "corridor",
                           "minutes")


# -- the whole job --------------------------------------------------------------

@dataclass
class DelayJobResult:
    """Everything the delay job shows, stores and exports."""

    preview: DataFrame
    shape: DataFrame
    date_type: str
    missing_counts: DataFrame
    clean: DataFrame
    distinct_types: DataFrame
    type_totals: DataFrame
    monthly: DataFrame
    load: LoadResult
    stored: DataFrame
    year_total: DataFrame
    top_corridors: DataFrame
    export_path: str


def run_delay_job(spark: SparkSession, raw: DataFrame, table: StoredTable, export_path: str,
                  year: int = REPORT_YEAR, k: int = TOP_CORRIDORS) -> DelayJobResult:
    """Clean with missing-value reports, summarise, keyed load, query and export.

    ``raw`` is delivered lines read with an all-text schema. Rerunning on the
    same files leaves the stored table unchanged.
    """
    clean = C.clean_delays(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean_out = clean.select(*C.DELAY_CLEAN_COLUMNS)
        reports = dict(
            preview=shown("First delivered lines", preview(raw, load_order(), 5)),
            shape=shown("Rows and columns", table_shape(raw)),
            missing_counts=shown("Missing values", missing_before(raw).unionByName(missing_after(clean))),
            distinct_types=shown("Delay types", R.distinct_in_first_order(
                clean, "delay_type", load_order_struct())),
            type_totals=shown("Minutes per type", R.totals_in_key_order(clean, "delay_type", "minutes")),
            monthly=shown(f"Minutes per month of {year}", R.monthly_totals(
                clean, "delay_date", "minutes", year)))
        date_type = dict(clean_out.dtypes)["delay_date"]
        print(f"Type of the date column: {date_type}")
        table.create_if_absent()
        result = load_keyed(table, clean)
        print(f"Rows inserted: {result.inserted}")
        in_year_rows = table.read(year)
        total = shown(f"Minutes in {year}", year_total(in_year_rows, year))
        top = shown(f"Top corridors of {year}", top_corridors(in_year_rows, year, k))
        export_csv(top, export_path, {"corridor": "Corridor", "total": "Total"}, [F.col("rank").asc()])
    finally:
        clean.unpersist()
    return DelayJobResult(date_type=date_type, clean=clean_out, load=result,
                          stored=table.read(), year_total=total, top_corridors=top,
                          export_path=export_path, **reports)


def corridor_day_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measured corridor day with the delays stored for it.

    Delays are summed per corridor and day before the join, so a busy corridor
    sends one row per day.
    """
    stored = _loaded_table(spark, tables_dir)[0].read()
    sums = stored.where(F.col("delay_date").isNotNull()).groupBy(
        F.col("corridor"), F.col("delay_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_delays"), F.sum("minutes").alias("delay_minutes"))
    days = read_table(spark, tables_dir, "corridor_days")
    return days.join(sums, ["corridor", "day"], "left").select(
        "metric_id", "corridor", "day", "avg_speed_kmh", "incidents_reported", "rainfall_mm",
        "event_intensity", "high_delay", *[F.coalesce(c, F.lit(0).cast("long")).alias(c)
                                           for c in ("n_delays", "delay_minutes")])


def delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole delay job on ``delay_log``; returns the exported top corridors."""
    table = delay_table(spark, fresh_table(spark, "delays"))
    job = run_delay_job(spark, lines(spark, tables_dir), table,
                        fresh_location(spark, "delay-top5"))
    return job.top_corridors
