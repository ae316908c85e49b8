"""The incident job and its reports.

Delivered incident lines are cleaned (day-first dates, undated lines dropped,
counts truncated, types normalised), reported on, loaded into a keyed table
``(incident_date, system, incident_type)`` with increasing ids, and the stored
table answers the year total and top systems. Each public function with the
signature ``(spark, tables_dir)`` reads ``incident_log`` from ``tables_dir``
and returns one result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.dates import (DAY_FIRST, guess_format, in_year, parse_day_first_or_iso,
                                     parse_with_format_column)
from daybook.functions.numbers import parse_measure
from daybook.functions.text import is_missing_token, normalize_label, trim_unicode
from daybook.operators import clean as C
from daybook.operators import increments
from daybook.operators import reports as R
from daybook.operators.numbering import number_rows
from daybook.operators.profile import column_types, preview, shown, table_shape
from daybook.session import fresh_location, fresh_table, written
from daybook.sources.deliveries import load_new_files, rows_of_files
from daybook.sources.export import export_by_year, export_csv, read_exported_years
from daybook.sources.logs import INCIDENTS, load_order, load_order_struct, read_log
from daybook.sources.tables import LoadResult, StoredTable, TableSpec

REPORT_YEAR = 2025
TOP_SYSTEMS = 3
ORDER = ["received_at", "source_file", "line_no"]

INCIDENT_TABLE = TableSpec(
    columns=(T.StructField("incident_date", T.DateType()),
             T.StructField("system", T.StringType()),
             T.StructField("incident_type", T.StringType()),
             T.StructField("count", T.LongType())),
    key=("incident_date", "system", "incident_type"),
    nulls_equal=False,
    id_column="id",
    extra=(T.StructField("source_file", T.StringType()),
           T.StructField("line_no", T.LongType()),
           T.StructField("received_at", T.TimestampNTZType())),
    year_of="incident_date",
)


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, tables_dir, INCIDENTS)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with provenance (for load order)."""
    return C.clean_incidents(lines(spark, tables_dir))


def incident_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned incident lines; undated lines dropped, repeats kept."""
    return cleaned(spark, tables_dir).select(*C.INCIDENT_CLEAN_COLUMNS)


def incident_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five delivered lines in load order, unchanged."""
    return preview(lines(spark, tables_dir), load_order(), 5)


def incident_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the delivered and the cleaned tables."""
    raw = lines(spark, tables_dir)
    clean = C.clean_incidents(raw).select(*C.INCIDENT_CLEAN_COLUMNS)
    return table_shape(raw, "raw").unionByName(table_shape(clean, "clean"))


def incident_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type of each cleaned column, as Spark resolves it for the cleaning plan."""
    return column_types(spark, incident_clean(spark, tables_dir).schema)


def missing_before(raw: DataFrame) -> DataFrame:
    checks = {
        "date": parse_day_first_or_iso("date_text").isNull(),
        "system": F.col("system").isNull(),
        "incident_type": is_missing_token("incident_type"),
        "count": is_missing_token("count_text"),
    }
    return C.missing_counts(raw, checks, "before")


def missing_after(clean: DataFrame) -> DataFrame:
    checks = {"date": F.col("incident_date").isNull(), "system": F.col("system").isNull(),
              "incident_type": F.col("incident_type").isNull(),
              "count": F.col("count").isNull()}
    return C.missing_counts(clean, checks, "after")


def incident_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per field before and after cleaning."""
    raw = lines(spark, tables_dir)
    return missing_before(raw).unionByName(missing_after(C.clean_incidents(raw)))


def incident_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines set aside by validation, with the reason, read back from the table that keeps them."""
    rejected = C.quarantine_incidents(lines(spark, tables_dir))
    table = StoredTable(spark, fresh_table(spark, "incident_quarantine"), TableSpec(columns=tuple(rejected.schema)))
    table.append(rejected)
    return table.read()


def incident_distinct_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised types in order of first appearance."""
    return R.distinct_in_first_order(cleaned(spark, tables_dir), "incident_type",
                                     load_order_struct())


def incident_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count per normalised type over cleaned lines, largest first."""
    return R.ranked_totals(cleaned(spark, tables_dir), "incident_type", "count")


def incident_month_calendar_2025(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve months of 2025 with totals, zero for empty months."""
    return R.month_calendar(cleaned(spark, tables_dir), "incident_date", "count", REPORT_YEAR)


def incident_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per observed month across all years."""
    return R.monthly_totals(cleaned(spark, tables_dir), "incident_date", "count")


def incident_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw type spellings with their normalised form and row counts."""
    return R.label_variants(lines(spark, tables_dir), "incident_type",
                            normalize_label("raw_type"))


def incident_row_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows numbered 0, 1, 2, … in load order."""
    clean = cleaned(spark, tables_dir)
    numbered = number_rows(clean, load_order(), name="position", start=0)
    return numbered.select("position", *C.INCIDENT_CLEAN_COLUMNS)


def incident_dates_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates read with the one layout the first usable value suggests.

    The first usable value is a grouped minimum over load order; its layout is
    one aggregated row that every line is then parsed with.
    """
    raw = lines(spark, tables_dir)
    usable = raw.where(~is_missing_token("date_text"))
    first = usable.agg(F.min_by(trim_unicode("date_text"), load_order_struct()).alias("__first"))
    fmt = first.select(F.coalesce(guess_format("__first"), F.lit(DAY_FIRST)).alias("date_format"))
    parsed = raw.crossJoin(F.broadcast(fmt)).select(
        "date_format",
        parse_with_format_column("date_text", F.col("date_format")).alias("__d"),
        parse_measure("count_text").alias("__n"))
    kept = parsed.where(F.col("__d").isNotNull())
    stats = kept.agg(F.count(F.lit(1)).alias("rows_kept"),
                     F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("count_total"))
    return fmt.crossJoin(stats)


LATE_AFTER_DAYS = 7


def arrival_lag(raw: DataFrame, clean: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per delivered file: dated lines, lines dated more than ``late_after`` days
    before the file arrived, lines dated after it arrived, and the largest lag.

    Late lines are loaded like any other; this audit shows where they come
    from. Files whose lines are all undated have zero counts.
    """
    files = raw.groupBy("source_file").agg(F.min(F.to_date("received_at")).alias("arrival_date"))
    lag = F.datediff(F.to_date("received_at"), F.col("incident_date"))
    per_file = clean.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_dated"),
        F.count_if(lag > late_after).alias("n_late"),
        F.count_if(lag < 0).alias("n_future"),
        F.max(lag).alias("max_lag_days"))
    out = files.join(per_file, "source_file", "left")
    zero = F.lit(0).cast("long")
    return out.select("source_file", "arrival_date",
                      F.coalesce("n_dated", zero).alias("n_dated"),
                      F.coalesce("n_late", zero).alias("n_late"),
                      F.coalesce("n_future", zero).alias("n_future"),
                      F.col("max_lag_days").cast("int").alias("max_lag_days"))


def incident_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-line audit of every delivered incident file."""
    raw = lines(spark, tables_dir)
    return arrival_lag(raw, C.clean_incidents(raw))


# -- stored table ------------------------------------------------------------

def incident_table(spark: SparkSession, name: str) -> StoredTable:
    return StoredTable(spark, name, INCIDENT_TABLE)


def load_keyed(table: StoredTable, clean: DataFrame) -> LoadResult:
    """Insert cleaned rows whose key is not stored; ids continue in load order."""
    return table.insert_or_ignore(clean, ORDER)


def _loaded_table(spark: SparkSession, tables_dir: str) -> StoredTable:
    table = incident_table(spark, fresh_table(spark, "incidents"))
    load_keyed(table, cleaned(spark, tables_dir))
    return table


def incident_load_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table after loading every delivered file into an empty table."""
    return _loaded_table(spark, tables_dir).read()


def load_report(raw: DataFrame, clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Per delivered file: cleaned lines offered, inserted and skipped."""
    files = raw.select("source_file").distinct()
    offered = clean.groupBy("source_file").agg(F.count(F.lit(1)).alias("offered"))
    inserted = stored.groupBy("source_file").agg(F.count(F.lit(1)).alias("inserted"))
    out = files.join(offered, "source_file", "left").join(inserted, "source_file", "left")
    o = F.coalesce(F.col("offered"), F.lit(0)).cast("long")
    i = F.coalesce(F.col("inserted"), F.lit(0)).cast("long")
    return out.select("source_file", o.alias("offered"), i.alias("inserted"),
                      (o - i).alias("skipped"))


def incident_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines offered, inserted and skipped per delivered file."""
    table = _loaded_table(spark, tables_dir)
    raw = lines(spark, tables_dir)
    return load_report(raw, C.clean_incidents(raw), table.stored_rows())


def year_total(stored: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    return R.year_total(stored, "incident_date", "count", year)


def top_systems(stored: DataFrame, year: int = REPORT_YEAR, k: int = TOP_SYSTEMS) -> DataFrame:
    return R.top_k(stored.where(in_year("incident_date", year)), "system", "count", k)


def incident_year_total_2025(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2025 total of the stored, deduplicated table."""
    return year_total(_loaded_table(spark, tables_dir).read(REPORT_YEAR))


def incident_top3_systems_2025(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three systems of 2025 in the stored table, also exported as CSV."""
    table = _loaded_table(spark, tables_dir)
    top = top_systems(table.read(REPORT_YEAR))
    export_csv(top, fresh_location(spark, "incident-top3"), {"system": "System", "total": "Total"},
               [F.col("rank").asc()])
    return top


def incident_system_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every system's stored 2025 total, ranked."""
    stored = _loaded_table(spark, tables_dir).read(REPORT_YEAR)
    return R.ranked_totals(stored.where(in_year("incident_date", REPORT_YEAR)), "system", "count")


def incident_top3_systems_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three systems of every stored year."""
    stored = _loaded_table(spark, tables_dir).read().where(F.col("incident_date").isNotNull())
    return R.top_k_per_group(stored, F.year("incident_date"), "year", "system", "count",
                             TOP_SYSTEMS).withColumn("year", F.col("year").cast("int"))


def count_conflicts(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored incidents whose count other lines of the same key contradict.

    Lines are added up per key before the join, so a key that very many lines
    repeat costs one row per task.
    """
    key = ["incident_date", "system", "incident_type"]
    told = (clean.where(F.col("system").isNotNull()).groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("count").alias("min_count"), F.max("count").alias("max_count"),
                 F.max_by("count", load_order_struct()).alias("last_count")).where("min_count < max_count"))
    told = written(clean.sparkSession, told, "count-conflicts")
    return stored.join(told, key).select("id", *key, "count", "n_lines", "min_count", "max_count", "last_count")


def incident_count_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored incidents that other delivered lines count differently."""
    return count_conflicts(cleaned(spark, tables_dir), _loaded_table(spark, tables_dir).read())


def load_by_arrival_day(spark: SparkSession, raw: DataFrame, table: StoredTable) -> DataFrame:
    """Load delivered incident lines one arrival day at a time, in day order.

    Rows offered and inserted per arrival day; see
    :func:`daybook.operators.increments.load_by_arrival_day`.
    """
    return increments.load_by_arrival_day(raw, C.clean_incidents, table, ORDER)


def incident_daily_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table after loading the files one arrival day at a time."""
    table = incident_table(spark, fresh_table(spark, "incidents"))
    load_by_arrival_day(spark, lines(spark, tables_dir), table)
    return table.read()


# -- the whole job --------------------------------------------------------------

@dataclass
class IncidentJobResult:
    """Everything the incident job shows, stores and exports."""

    preview: DataFrame
    shape: DataFrame
    column_types: DataFrame
    clean: DataFrame
    distinct_types: DataFrame
    type_totals: DataFrame
    month_calendar: DataFrame
    load: LoadResult
    stored: DataFrame
    load_report: DataFrame
    year_total: DataFrame
    top_systems: DataFrame
    export_path: str


def run_incident_job(spark: SparkSession, raw: DataFrame, table: StoredTable,
                     export_path: str, year: int = REPORT_YEAR,
                     k: int = TOP_SYSTEMS) -> IncidentJobResult:
    """Clean, report, load (keyed, ids in load order), query and export.

    ``raw`` is delivered lines with every field as text (from the line table
    or from CSV files, see :mod:`daybook.sources.landing`). The cleaned rows
    are persisted while the reports, printed as the job runs, and the load read them. Rerunning the
    job on the same files inserts nothing, lines without a system included.
    """
    clean = C.clean_incidents(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean_out = clean.select(*C.INCIDENT_CLEAN_COLUMNS)
        reports = dict(
            preview=shown("First delivered lines", preview(raw, load_order(), 5)),
            column_types=shown("Column types", column_types(spark, clean_out.schema)),
            shape=shown("Rows and columns",
                        table_shape(raw, "raw").unionByName(table_shape(clean_out, "clean"))),
            distinct_types=shown("Incident types", R.distinct_in_first_order(
                clean, "incident_type", load_order_struct())),
            type_totals=shown("Incidents per type", R.ranked_totals(clean, "incident_type", "count")),
            month_calendar=shown(f"Incidents per month of {year}", R.month_calendar(
                clean, "incident_date", "count", year).orderBy("month")))
        result = load_new_files(table, raw, lambda new: rows_of_files(clean, new), ORDER)
        print(f"Rows inserted: {result.inserted}")
        in_year_rows = table.read(year)
        total = shown(f"Incidents in {year}", year_total(in_year_rows, year))
        top = shown(f"Top systems of {year}", top_systems(in_year_rows, year, k))
        export_csv(top, export_path, {"system": "System", "total": "Total"}, [F.col("rank").asc()])
    finally:
        clean.unpersist()
    return IncidentJobResult(clean=clean_out, load=result, stored=table.read(),
                             load_report=load_report(raw, clean, table.stored_rows()),
                             year_total=total, top_systems=top, export_path=export_path, **reports)


def run_summary(job: IncidentJobResult) -> DataFrame:
    """Everything the job reported, as rows (section, position, item, value)."""
    none = F.lit(None).cast("long")
    raw_shape = job.shape.where("stage = 'raw'")
    month = F.substring("month", 6, 2).cast("int")
    inserted = job.shape.sparkSession.range(1).select(F.lit(job.load.inserted).alias("rows"))
    parts = [
        ("shape", raw_shape, F.lit(1), F.lit("rows"), F.col("n_rows")),
        ("shape", raw_shape, F.lit(2), F.lit("columns"), F.col("n_cols")),
        ("types", job.distinct_types, F.col("position"), F.col("incident_type"), none),
        ("type_totals", job.type_totals, F.col("rank"), F.col("incident_type"), F.col("total")),
        (f"months_{REPORT_YEAR}", job.month_calendar, month, F.col("month"), F.col("total")),
        ("inserted", inserted, F.lit(1), F.lit("rows"), F.col("rows")),
        (f"total_{REPORT_YEAR}", job.year_total, F.lit(1), F.lit("total"), F.col("total")),
        (f"top_systems_{REPORT_YEAR}", job.top_systems, F.col("rank"), F.col("system"), F.col("total")),
    ]
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("section"), position.cast("int").alias("position"),
                    item.alias("item"), value.cast("long").alias("value"))
        for name, rows, position, item, value in parts])


def _run_whole_job(spark: SparkSession, tables_dir: str) -> IncidentJobResult:
    table = incident_table(spark, fresh_table(spark, "incidents"))
    return run_incident_job(spark, lines(spark, tables_dir), table, fresh_location(spark, "incident-top3"))


def incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole incident job on ``incident_log``; returns the exported top systems."""
    return _run_whole_job(spark, tables_dir).top_systems


def incident_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole incident job; returns every figure it reported on the way."""
    return run_summary(_run_whole_job(spark, tables_dir))


def incident_table_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table written as CSV files by year and read back from them."""
    stored = _loaded_table(spark, tables_dir).read()
    path = fresh_location(spark, "incident-export")
    export_by_year(stored, path, "incident_date")
    return read_exported_years(spark, path, stored.schema)
