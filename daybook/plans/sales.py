"""The sales jobs: keyed, replacing and appending loads of delivered sales lines.

Three ways to clean and store the same delivered lines:

* keyed: missing prices take the mean price, undated lines are kept, and the
  table keeps the first row per (sale_date, product), a null date equal to
  another null;
* replace: fixed defaults, strictly day-first dates (others dropped), and the
  table is replaced on every run, duplicates kept; a missing input file is
  reported and skipped;
* append: fixed defaults, day-first or ISO dates, every run appends every line.

Every variant recomputes ``total = quantity × price``. Each public function
with the signature ``(spark, tables_dir)`` reads ``sales_log`` from
``tables_dir``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.dates import ISO, in_year, month_text, parse_date
from daybook.functions.numbers import format_fixed, nan_to_null, truncate_to_long
from daybook.operators import clean as C
from daybook.operators import reports as R
from daybook.operators.filters import filter_prefix
from daybook.operators.profile import shown
from daybook.session import fresh_table
from daybook.sources.landing import read_table_or_empty, with_dates
from daybook.sources.logs import SALES, read_log
from daybook.sources.tables import LoadResult, StoredTable, TableSpec

REPORT_YEAR = 2023
ORDER = ["received_at", "source_file", "line_no"]

_PROVENANCE = (T.StructField("source_file", T.StringType()),
               T.StructField("line_no", T.LongType()),
               T.StructField("received_at", T.TimestampNTZType()))

SALES_KEYED_TABLE = TableSpec(
    columns=(T.StructField("sale_date", T.DateType()),
             T.StructField("product", T.StringType()),
             T.StructField("quantity", T.LongType()),
             T.StructField("price", T.DoubleType()),
             T.StructField("total", T.DoubleType())),
    key=("sale_date", "product"),
    nulls_equal=True,
    extra=_PROVENANCE,
    year_of="sale_date",
)

SALES_TABLE = TableSpec(
    columns=(T.StructField("sale_date", T.DateType()),
             T.StructField("product", T.StringType()),
             T.StructField("quantity", T.DoubleType()),
             T.StructField("price", T.DoubleType()),
             T.StructField("total", T.DoubleType())),
    extra=_PROVENANCE,
    year_of="sale_date",
)

KEYED_CLEAN_COLUMNS = ["source_file", "line_no", "sale_date", "product", "quantity", "price",
                       "total"]
REPLACE_CLEAN_COLUMNS = ["sale_date", "product", "quantity", "price", "total", "source_file",
                         "line_no"]


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, tables_dir, SALES)


# -- keyed ---------------------------------------------------------------------

def sales_price_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unit price over every delivered line with a price, and how many there are."""
    return C.column_mean(lines(spark, tables_dir), "price").select(
        F.col("mean_price"), F.col("n_price").alias("n_priced"))


def sales_clean_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines cleaned for the keyed load (mean-filled price, undated lines kept)."""
    return C.clean_sales_keyed(lines(spark, tables_dir)).select(*KEYED_CLEAN_COLUMNS)


def sales_read_dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line with its date read and the month of sale, nothing filled."""
    dated = with_dates(lines(spark, tables_dir), ["date_text"])
    return dated.select("source_file", "line_no", F.col("date_text").alias("sale_date"),
                        month_text("date_text").alias("month"), "product",
                        *[nan_to_null(c).alias(c) for c in ("quantity", "price", "total")])


def sales_total_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its total filled or repaired from quantity and price."""
    return C.repaired_totals(lines(spark, tables_dir))


def sales_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose delivered total is missing or disagrees with quantity × price."""
    return C.total_mismatches(lines(spark, tables_dir))


def sales_quantity_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per product over keyed-cleaned lines, in product order."""
    clean = C.clean_sales_keyed(lines(spark, tables_dir))
    return R.totals_in_key_order(clean, "product", "quantity", out="quantity")


def sales_monthly_2023(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales totals per observed month of 2023 over keyed-cleaned lines."""
    clean = C.clean_sales_keyed(lines(spark, tables_dir))
    return R.monthly_totals(clean, "sale_date", "total", REPORT_YEAR, zero_for_null=True)


def keyed_table(spark: SparkSession, name: str) -> StoredTable:
    return StoredTable(spark, name, SALES_KEYED_TABLE)


def load_keyed(table: StoredTable, clean: DataFrame) -> LoadResult:
    """Keyed insert; quantity is truncated toward zero after the total was computed."""
    return table.insert_or_ignore(clean.withColumn("quantity", truncate_to_long("quantity")),
                                  ORDER)


def _keyed_loaded(spark: SparkSession, tables_dir: str) -> StoredTable:
    table = keyed_table(spark, fresh_table(spark, "sales"))
    load_keyed(table, C.clean_sales_keyed(lines(spark, tables_dir)))
    return table


def sales_load_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed sales table after one load into an empty table."""
    return _keyed_loaded(spark, tables_dir).read()


def stored_year_total(stored: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    return R.year_total(stored, "sale_date", "total", year)


def product_summary(stored: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Units per product in one year, ranked largest first, ties by product."""
    return R.ranked_totals(stored.where(in_year("sale_date", year)), "product", "quantity",
                           out="quantity")


def year_total_text(total: DataFrame) -> DataFrame:
    return total.select(format_fixed("total", 2).alias("total_text"))


def sales_stored_year_total_2023(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales value of 2023 in the keyed table."""
    return stored_year_total(_keyed_loaded(spark, tables_dir).read(REPORT_YEAR))


def sales_stored_product_summary_2023(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored units per product in 2023, ranked."""
    return product_summary(_keyed_loaded(spark, tables_dir).read(REPORT_YEAR))


def sales_year_total_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table's 2023 total as text with two decimals."""
    return year_total_text(stored_year_total(_keyed_loaded(spark, tables_dir).read(REPORT_YEAR)))


@dataclass
class KeyedSalesResult:
    clean: DataFrame
    quantity_by_product: DataFrame
    monthly: DataFrame
    load: LoadResult
    stored: DataFrame
    year_total: DataFrame
    year_total_text: DataFrame
    product_summary: DataFrame


def run_keyed_sales_job(spark: SparkSession, raw: DataFrame, table: StoredTable,
                        year: int = REPORT_YEAR) -> KeyedSalesResult:
    """Clean with mean-price fill, report, keyed load, query one year.

    A rerun on the same lines leaves the stored table unchanged.
    """
    clean = C.clean_sales_keyed(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        by_product = shown("Units per product", R.totals_in_key_order(
            clean, "product", "quantity", out="quantity"))
        monthly = shown(f"Sales per month of {year}", R.monthly_totals(
            clean, "sale_date", "total", year, zero_for_null=True))
        table.create_if_absent()
        result = load_keyed(table, clean)
    finally:
        clean.unpersist()
    print(f"Rows inserted: {result.inserted}")
    total = stored_year_total(table.read(year), year).checkpoint()
    return KeyedSalesResult(
        clean=clean.select(*KEYED_CLEAN_COLUMNS),
        quantity_by_product=by_product,
        monthly=monthly,
        load=result,
        stored=table.read(),
        year_total=total,
        year_total_text=shown(f"Sales in {year}", year_total_text(total)),
        product_summary=shown(f"Units per product in {year}", product_summary(table.read(year), year)),
    )


def sales_report_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole keyed sales job; returns the stored 2023 product summary."""
    table = keyed_table(spark, fresh_table(spark, "sales"))
    return run_keyed_sales_job(spark, lines(spark, tables_dir), table).product_summary


# -- replace ---------------------------------------------------------------------

def sales_table(spark: SparkSession, name: str) -> StoredTable:
    return StoredTable(spark, name, SALES_TABLE)


def clean_replace(raw: DataFrame) -> DataFrame:
    return C.clean_sales_fixed(raw, strict_day_first=True)


def sales_clean_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines cleaned for the replacing load (strict day-first dates, fixed defaults)."""
    return clean_replace(lines(spark, tables_dir)).select(*REPLACE_CLEAN_COLUMNS)


def sales_ranked_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per product over replace-cleaned lines, ranked."""
    return R.ranked_totals(clean_replace(lines(spark, tables_dir)), "product", "quantity",
                           out="quantity")


def sales_resampled_2023(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals of 2023 from first to last observed month, zero in gaps."""
    return R.monthly_resampled(clean_replace(lines(spark, tables_dir)), "sale_date", "total",
                               REPORT_YEAR)


def _replaced(spark: SparkSession, tables_dir: str) -> StoredTable:
    table = sales_table(spark, fresh_table(spark, "sales"))
    table.replace(clean_replace(lines(spark, tables_dir)))
    return table


def sales_load_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table after replacing its contents with the cleaned lines."""
    return _replaced(spark, tables_dir).read()


def sales_replaced_total_2023(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and total of the replaced table whose date text starts with the year."""
    stored = _replaced(spark, tables_dir).read().withColumn("sale_date", F.col("sale_date").cast("string"))
    return filter_prefix(stored, "sale_date", str(REPORT_YEAR)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("total").alias("total"))


@dataclass
class ReplaceSalesResult:
    found: bool
    clean: DataFrame
    ranked_quantity: DataFrame | None
    resampled: DataFrame | None
    load: LoadResult | None
    stored: DataFrame | None
    year_total: DataFrame | None
    product_summary: DataFrame | None


def run_replace_sales_job(spark: SparkSession, source_path: str, table: StoredTable,
                          year: int = REPORT_YEAR) -> ReplaceSalesResult:
    """Read (or skip a missing input), clean, report, replace the table, query one year.

    A missing input path is reported through ``found=False``: the cleaned
    table is empty, the stored table is neither created nor touched, and the
    queries are skipped. Other read errors are raised.
    """
    raw, found = read_table_or_empty(spark, source_path, SALES.schema)
    if not found:
        print(f"No sales file at {source_path}; nothing loaded")
    clean = clean_replace(raw)
    if not found or clean.isEmpty():
        return ReplaceSalesResult(found, clean.select(*C.SALES_OUT), None, None, None, None,
                                  None, None)
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranked = shown("Units per product", R.ranked_totals(clean, "product", "quantity", out="quantity"))
        resampled = shown(f"Sales per month of {year}", R.monthly_resampled(
            clean, "sale_date", "total", year))
        result = table.replace(clean)
    finally:
        clean.unpersist()
    return ReplaceSalesResult(
        found=True,
        clean=clean.select(*REPLACE_CLEAN_COLUMNS),
        ranked_quantity=ranked,
        resampled=resampled,
        load=result,
        stored=table.read(),
        year_total=shown(f"Sales in {year}", R.year_total(table.read(year), "sale_date", "total", year)),
        product_summary=shown(f"Units per product in {year}", product_summary(table.read(year), year)),
    )


def sales_report_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole replacing sales job; returns the replaced table's 2023 product summary."""
    table = sales_table(spark, fresh_table(spark, "sales"))
    job = run_replace_sales_job(spark, f"{tables_dir.rstrip('/')}/{SALES.table}.parquet", table)
    if job.product_summary is None:
        return spark.createDataFrame([], "rank int, product string, quantity double")
    return job.product_summary


def sales_missing_file_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replacing job pointed at a sales file that was never delivered.

    The path is the delivered table's name with a suffix that is never
    written, so the job sees the same layout but no file.
    """
    missing = f"{tables_dir.rstrip('/')}/{SALES.table}.parquet.not-delivered"
    table = sales_table(spark, fresh_table(spark, "sales"))
    job = run_replace_sales_job(spark, missing, table)
    if job.found or table.exists():
        raise RuntimeError("a missing sales file must leave the stored table untouched")
    return job.clean


# -- append ------------------------------------------------------------------------

def clean_append(raw: DataFrame) -> DataFrame:
    return C.clean_sales_fixed(raw, strict_day_first=False)


def _appended(spark: SparkSession, tables_dir: str, runs: int = 1) -> StoredTable:
    table = sales_table(spark, fresh_table(spark, "sales"))
    for _ in range(runs):
        table.append(clean_append(lines(spark, tables_dir)))
    return table


def sales_load_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unkeyed sales table after one appending load into an empty table."""
    return _appended(spark, tables_dir).read()


def sales_monthly_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per observed month, all years, over the appended table."""
    stored = _appended(spark, tables_dir).read()
    return R.monthly_totals(stored, "sale_date", "total")


@dataclass
class AppendSalesResult:
    load: LoadResult
    stored: DataFrame
    monthly: DataFrame
    quantity_by_product: DataFrame
    year_total: DataFrame
    product_summary: DataFrame


def run_append_sales_job(spark: SparkSession, raw: DataFrame, table: StoredTable,
                         year: int = REPORT_YEAR) -> AppendSalesResult:
    """Clean with fixed defaults, append every line, report and query one year."""
    table.create_if_absent()
    result = table.append(clean_append(raw))
    stored = table.read()
    return AppendSalesResult(
        load=result,
        stored=stored,
        monthly=shown("Sales per month", R.monthly_totals(stored, "sale_date", "total")),
        quantity_by_product=shown("Units per product", R.totals_in_key_order(
            stored, "product", "quantity", out="quantity")),
        year_total=shown(f"Sales in {year}", R.year_total(table.read(year), "sale_date", "total", year)),
        product_summary=shown(f"Units per product in {year}", product_summary(table.read(year), year)),
    )


def sales_report_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole appending sales job; returns the 2023 product summary after one load."""
    table = sales_table(spark, fresh_table(spark, "sales"))
    return run_append_sales_job(spark, lines(spark, tables_dir), table).product_summary


# -- the three loads side by side ------------------------------------------------------

def sales_totals_reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the totals of the three sales tables differ, year by year.

    The replacing load drops lines with ISO dates; the keyed load fills missing prices
    with the mean and skips repeated keys.
    """
    raw = lines(spark, tables_dir)
    keyed = C.clean_sales_keyed(raw)
    unpriced = keyed.join(raw.where(nan_to_null("price").isNull()).select("source_file", "line_no").distinct(),
                          ["source_file", "line_no"], "left_semi")
    iso = clean_append(raw.where(parse_date("date_text", ISO).isNotNull()))
    parts = {"replace_total": _replaced(spark, tables_dir).read(), "iso_dates": iso,
             "append_total": _appended(spark, tables_dir).read(), "mean_prices": unpriced,
             "cleaned_total": keyed, "keyed_total": _keyed_loaded(spark, tables_dir).read()}
    sums = reduce(DataFrame.union, [
        rows.where(F.col("sale_date").isNotNull()).groupBy(F.year("sale_date").alias("year"))
        .agg(F.sum(nan_to_null("total")).alias("total")).select("year", F.lit(name).alias("part"), "total")
        for name, rows in parts.items()])
    total = {name: F.coalesce(F.sum(F.when(F.col("part") == name, F.col("total"))), F.lit(0.0)) for name in parts}
    return sums.groupBy("year").agg(
        *[total[name].alias(name) for name in ("replace_total", "iso_dates", "append_total", "mean_prices")],
        (total["cleaned_total"] - total["keyed_total"]).alias("repeated_keys"), total["keyed_total"].alias("keyed_total")
    ).select("year", "replace_total", "iso_dates", "append_total", "mean_prices", "repeated_keys", "keyed_total")
