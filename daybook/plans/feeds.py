"""Reports over several feeds at once: dashboard totals, restated months, inferred column types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import clean as C
from daybook.operators.profile import infer_types
from daybook.plans import delays, incidents
from daybook.plans.nightly import FEEDS
from daybook.session import fresh_location, fresh_table
from daybook.sources.landing import collect_lines, read_csv
from daybook.sources.logs import CARRIED, read_log


def totals_by_span(rows: DataFrame, date: str, place: str, kind: str, measure: str) -> DataFrame:
    """Lines, totals and places for all time, each year and each month, per type and over all types.

    The rows are read once and added up per month, type and place before they are
    multiplied for the six groupings. Undated rows count only for all time.
    """
    cells = rows.groupBy(F.date_format(date, "yyyy").alias("year"), F.date_format(date, "yyyy-MM").alias("month"),
                         F.col(kind).alias("type"), F.col(place).alias("place")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(measure).alias("m"))
    year, month, of_type = F.col("year"), F.col("month"), F.col("type")
    sets = [[], [of_type], [year], [year, of_type], [month], [month, of_type]]
    totals = cells.groupingSets(sets, year, month, of_type).agg(
        F.grouping("year").alias("no_year"), F.grouping("month").alias("no_month"),
        F.sum("n").alias("n_lines"), F.sum("m").alias("total"), F.count_distinct("place").alias("n_places"))
    span = F.when(F.col("no_year") == 0, "year").when(F.col("no_month") == 0, "month").otherwise("all")
    return (totals.select(span.alias("span"), F.coalesce("year", "month").alias("period"), "type", "n_lines", "total", "n_places")
            .where("(span = 'all' OR period IS NOT NULL) AND n_lines > 0"))


def feeds_report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every total behind the incident and delay charts, for dashboards."""
    parts = {"incidents": totals_by_span(incidents.cleaned(spark, tables_dir), "incident_date", "system", "incident_type", "count"),
             "delays": totals_by_span(delays.cleaned(spark, tables_dir), "delay_date", "corridor", "delay_type", "minutes")}
    return reduce(DataFrame.union, [df.select(F.lit(feed).alias("feed"), "*") for feed, df in parts.items()])


def restated_months(stored: DataFrame, date: str, measure: str) -> DataFrame:
    """Each month's total when it closed, and what rows that arrived later added to it."""
    arrived, closed = F.to_date("received_at"), F.add_months(F.trunc(date, "month"), 1)
    late = arrived >= closed
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col(measure))), F.lit(0)).cast("long")
    return (stored.where(F.col(date).isNotNull()).groupBy(F.date_format(date, "yyyy-MM").alias("month"))
            .agg(total(~late).alias("closing_total"), F.count_if(late).alias("late_rows"), total(late).alias("late_total"),
                 total(F.lit(True)).alias("final_total"), F.max(F.when(late, arrived)).alias("last_change")))


def months_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How lines that arrived late changed the stored monthly totals of incidents and delays."""
    of_incidents = incidents.incident_table(spark, fresh_table(spark, "incidents"))
    incidents.load_keyed(of_incidents, incidents.cleaned(spark, tables_dir))
    of_delays = delays.delay_table(spark, fresh_table(spark, "delays"))
    delays.load_keyed(of_delays, delays.cleaned(spark, tables_dir))
    parts = {"incidents": restated_months(of_incidents.stored_rows(), "incident_date", "count"),
             "delays": restated_months(of_delays.stored_rows(), "delay_date", "minutes")}
    return reduce(DataFrame.union, [df.select(F.lit(feed).alias("feed"), "*") for feed, df in parts.items()])


def feeds_types_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types of every delivered file, found by reading its fields without a schema."""
    parts = []
    for feed, (kind, _) in FEEDS.items():
        path = fresh_location(spark, f"untyped-{feed}")
        collect_lines(read_log(spark, tables_dir, kind), kind, path)
        file = CARRIED[0]
        typed = infer_types(read_csv(spark, path), dict(zip(kind.csv_header, [f.name for f in kind.fields])), [file])
        parts.append(typed.select(F.lit(feed).alias("feed"), F.col(file).alias("source_file"),
                                  *[c for c in typed.columns if c != file]))
    return reduce(DataFrame.union, parts)
