"""Cleaning of delivered lines: dates, labels, measures, fills and repairs.

Every function maps a DataFrame of delivered lines to cleaned rows with
column expressions only (no Python per row), so cleaning fuses into the scan's
whole-stage code and filters on the result push down where they can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import (DAY_FIRST, day_first_or_iso_trimmed, parse_date,
                                     parse_day_first_or_iso)
from daybook.functions.numbers import (decimal_from_trimmed, is_bad_measure_text, nan_to_null,
                                       whole_number)
from daybook.functions.text import label_from_upper, trim_unicode

PROVENANCE = ["source_file", "line_no", "received_at"]


# -- generic building blocks ------------------------------------------------

def fill_constants(df: DataFrame, mapping: dict[str, object]) -> DataFrame:
    """Fill nulls (and NaN in floating columns) with one default per column."""
    out = df
    for name, value in mapping.items():
        c = F.col(name)
        dtype = dict(df.dtypes)[name]
        if dtype in ("double", "float"):
            c = nan_to_null(c)
        out = out.withColumn(name, F.coalesce(c, F.lit(value).cast(dtype)))
    return out


def fill_by_type(df: DataFrame, text: str = "UNKNOWN", number: float = 0) -> DataFrame:
    """Fill every text column with ``text`` and every numeric column with ``number``."""
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    mapping = {n: (text if t == "string" else number) for n, t in df.dtypes
               if t == "string" or t in numeric or t.startswith("decimal")}
    return fill_constants(df, mapping)


def column_mean(df: DataFrame, col: str) -> DataFrame:
    """One row: the unweighted mean of ``col`` over rows with a value, and their count.

    NaN counts as missing. The mean is null when no row has a value.
    """
    v = nan_to_null(F.col(col))
    return df.agg(F.avg(v).alias(f"mean_{col}"), F.count(v).alias(f"n_{col}"))


def fill_mean(df: DataFrame, col: str, mean_of: DataFrame | None = None) -> DataFrame:
    """Fill missing values of ``col`` with its mean over ``mean_of`` (default ``df``).

    The mean is one aggregated row, so the broadcast is one row whatever the
    size of the data.
    """
    stats = column_mean(mean_of if mean_of is not None else df, col).select(
        F.col(f"mean_{col}").alias("__mean"))
    joined = df.crossJoin(F.broadcast(stats))
    return joined.withColumn(col, F.coalesce(nan_to_null(F.col(col)), F.col("__mean"))).drop(
        "__mean")


def fill_from_expr(df: DataFrame, col: str, expr: Column) -> DataFrame:
    """Fill missing values of ``col`` from other columns of the same row."""
    return df.withColumn(col, F.coalesce(nan_to_null(F.col(col)), expr))


def derive_product(df: DataFrame, out: str, a: str, b: str) -> DataFrame:
    """Add or overwrite ``out = a × b`` (for instance a line total)."""
    return df.withColumn(out, F.col(a) * F.col(b))


def repair_column(df: DataFrame, col: str, expected: Column) -> DataFrame:
    """Replace values that differ from ``expected`` (null-safe) by ``expected``."""
    return df.withColumn(col, F.when(~F.col(col).eqNullSafe(expected), expected)
                         .otherwise(F.col(col)))


def rows_where(df: DataFrame, test: Column) -> DataFrame:
    """The rows for which ``test`` holds, with every column worked out once.

    Spark moves a plain filter below the projections that its columns come from and
    parses the text again there, once for each mention; a generator stays in its place.
    """
    return df.withColumn("__kept", F.explode(F.when(test, F.array(F.lit(True))))).drop("__kept")


# -- incidents and delays -----------------------------------------------------

def clean_event_lines(lines: DataFrame, *, date_in: str, date_out: str, source_in: str,
                      source_out: str, type_in: str, type_out: str, measure_in: str,
                      measure_out: str, drop_undated: bool,
                      source_fill: str | None) -> DataFrame:
    """Clean delivered lines that carry a date, a source, a type and a count.

    Dates are day-first or ISO; types are trimmed, upper-cased and
    ``UNKNOWN`` when missing; the measure is truncated toward zero and 0 when
    missing or unreadable. ``source_fill`` replaces a null source (None keeps
    it). Provenance columns are kept for load order.
    """
    source = F.col(source_in)
    if source_fill is not None:
        source = F.coalesce(source, F.lit(source_fill))
    prov = [c for c in (*PROVENANCE, "file_path", "file_length") if c in lines.columns]
    # Three projections so each piece of text work is done once per value:
    # trim, then classify and convert, then truncate. Catalyst keeps them
    # apart because merging would repeat the non-trivial expressions.
    trimmed = lines.select(*prov, trim_unicode(date_in).alias("__date"),
                           source.alias(source_out),
                           F.upper(trim_unicode(type_in)).alias("__type"),
                           trim_unicode(measure_in).alias("__measure"))
    parsed = trimmed.select(*prov, day_first_or_iso_trimmed("__date").alias(date_out),
                            source_out, label_from_upper("__type").alias(type_out),
                            whole_number("__measure", decimal_from_trimmed("__measure")).alias("__number"))
    out = parsed.select(*prov, date_out, source_out, type_out,
                        F.coalesce("__number", F.lit(0).cast("long"))
                        .alias(measure_out))
    return rows_where(out, F.col(date_out).isNotNull()) if drop_undated else out


def clean_incidents(lines: DataFrame) -> DataFrame:
    """Incident lines: day-first dates with undated lines dropped, count 0 when missing."""
    return clean_event_lines(lines, date_in="date_text", date_out="incident_date",
                             source_in="system", source_out="system",
                             type_in="incident_type", type_out="incident_type",
                             measure_in="count_text", measure_out="count",
                             drop_undated=True, source_fill=None)


def clean_delays(lines: DataFrame) -> DataFrame:
    """Delay lines: every line kept, undated ones with a null date, text filled with UNKNOWN."""
    return clean_event_lines(lines, date_in="date_text", date_out="delay_date",
                             source_in="corridor", source_out="corridor",
                             type_in="delay_type", type_out="delay_type",
                             measure_in="minutes_text", measure_out="minutes",
                             drop_undated=False, source_fill="UNKNOWN")


INCIDENT_CLEAN_COLUMNS = ["source_file", "line_no", "incident_date", "system", "incident_type",
                          "count"]
DELAY_CLEAN_COLUMNS = ["source_file", "line_no", "delay_date", "corridor", "delay_type",
                       "minutes"]


def quarantine_incidents(lines: DataFrame) -> DataFrame:
    """Incident lines that fail validation, with the reason.

    ``bad_date``: the date is missing or unreadable, so cleaning drops the line.
    ``bad_count``: the date is fine but the count text is present and not a
    number, so the line is kept with count 0.
    """
    date_ok = parse_day_first_or_iso("date_text").isNotNull()
    reason = (F.when(~date_ok, F.lit("bad_date"))
              .when(is_bad_measure_text("count_text"), F.lit("bad_count")))
    return (lines.select("source_file", "line_no", "date_text", "count_text",
                         reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def undated_lines(lines: DataFrame) -> DataFrame:
    """Incident lines without a readable date, as delivered: what cleaning drops."""
    dated = lines.select("*", trim_unicode("date_text").alias("__date"))
    return (rows_where(dated, day_first_or_iso_trimmed("__date").isNull())
            .select("source_file", "line_no", "date_text", "system", "incident_type", "count_text"))


# -- sales ---------------------------------------------------------------------

SALES_OUT = ["sale_date", "product", "quantity", "price", "total"]


def _sales_base(lines: DataFrame, date: Column) -> DataFrame:
    return lines.select(
        *PROVENANCE,
        date.alias("sale_date"),
        F.coalesce(F.col("product"), F.lit("Unknown")).alias("product"),
        F.coalesce(nan_to_null("quantity"), F.lit(0.0)).alias("quantity"),
        nan_to_null("price").alias("price"),
        nan_to_null("total").alias("delivered_total"),
    )


def clean_sales_keyed(lines: DataFrame) -> DataFrame:
    """Sales lines for the keyed load: missing prices take the mean price.

    The mean is over every delivered line with a price (repeats and undated
    lines included). Dates are day-first or ISO, undated lines kept; the
    delivered total is replaced by quantity × price.
    """
    base = _sales_base(lines, parse_day_first_or_iso("date_text"))
    filled = fill_mean(base, "price", mean_of=lines)
    return filled.withColumn("total", F.col("quantity") * F.col("price"))


def clean_sales_fixed(lines: DataFrame, strict_day_first: bool) -> DataFrame:
    """Sales lines with fixed defaults: product Unknown, quantity and price 0.

    ``strict_day_first`` reads only ``d/M/yyyy`` and drops lines without such
    a date; otherwise ISO dates are read too and undated lines are kept.
    """
    date = (parse_date("date_text", DAY_FIRST) if strict_day_first
            else parse_day_first_or_iso("date_text"))
    base = _sales_base(lines, date)
    out = base.withColumn("price", F.coalesce(F.col("price"), F.lit(0.0)))
    out = out.withColumn("total", F.col("quantity") * F.col("price"))
    if strict_day_first:
        out = out.where(F.col("sale_date").isNotNull())
    return out


def total_mismatches(lines: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Delivered sales lines whose total is missing or disagrees with quantity × price.

    Quantity and price are cleaned as for the keyed load (mean-filled price).
    """
    cleaned = clean_sales_keyed(lines)
    delivered, computed = F.col("delivered_total"), F.col("total")
    bad = (delivered.isNull()
           | (computed.isNull() & delivered.isNotNull())
           | (F.abs(delivered - computed) > F.lit(tolerance)))
    return cleaned.where(bad).select("source_file", "line_no",
                                     delivered.alias("delivered_total"),
                                     computed.alias("computed_total"))


def repaired_totals(lines: DataFrame) -> DataFrame:
    """Every sales line with its total filled or repaired, and what was done to it.

    ``action`` is ``filled`` where no total was delivered, ``repaired`` where it
    differs from quantity × price (cleaned as for the keyed load), else ``kept``.
    """
    rows = derive_product(clean_sales_keyed(lines), "computed", "quantity", "price")
    delivered, computed = F.col("delivered_total"), F.col("computed")
    action = (F.when(delivered.isNull(), "filled")
              .when(~delivered.eqNullSafe(computed), "repaired").otherwise("kept"))
    filled = fill_from_expr(rows.withColumn("total", delivered), "total", computed)
    return repair_column(filled, "total", computed).select(
        "source_file", "line_no", "delivered_total", "total", action.alias("action"))


# -- missing-value counts --------------------------------------------------------

def missing_counts(df: DataFrame, checks: dict[str, Column], stage: str) -> DataFrame:
    """One row per field: how many rows are missing, by one aggregate pass.

    ``checks`` maps a field name to a boolean column that is true when the
    value is missing.
    """
    aggs = [F.count_if(cond).alias(name) for name, cond in checks.items()]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}`" for n in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stack}) as (field, missing)").select(
        F.lit(stage).alias("stage"), "field", F.col("missing").cast("long"))


def missing_by_column(df: DataFrame, cols: list[str] | None = None,
                      stage: str | None = None) -> DataFrame:
    """Nulls (and NaN in floating columns) per column, in one aggregate pass.

    One row per column: ``field`` and ``missing`` (plus ``stage`` when given).
    """
    types = dict(df.dtypes)
    checks = {}
    for c in cols or df.columns:
        cond = F.col(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(c)
        checks[c] = cond
    out = missing_counts(df, checks, stage or "")
    return out if stage is not None else out.drop("stage")
