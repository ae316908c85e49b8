"""Physical plans: filters reach the scans, columns are pruned, no Python runs per row."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from daybook.operators.clean import clean_incidents, undated_lines
from daybook.operators.numbering import number_rows
from daybook.plans import delays, incidents, sales


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_year_filter_reaches_the_stored_table_scan(spark, scratch, tables_dir, schema):
    table = incidents.incident_table(spark, f"{schema}.t")
    incidents.load_keyed(table, incidents.cleaned(spark, tables_dir))
    plan = _plan(incidents.year_total(table.read()))
    assert "GreaterThanOrEqual(incident_date,2025-01-01)" in plan
    assert "LessThan(incident_date,2026-01-01)" in plan
    assert "ReadSchema: struct<incident_date:date,count:bigint>" in plan


def test_dates_are_parsed_once_when_undated_lines_are_told_apart(spark, tables_dir):
    lines = incidents.lines(spark, tables_dir)
    for df in (clean_incidents(lines), undated_lines(lines)):
        plan = _plan(df)
        assert plan.count("try_to_date") == 1 and plan.count("trim(date_text") == 1


def test_cleaning_is_jvm_side_and_pruned(spark, tables_dir):
    for df in (incidents.incident_type_totals(spark, tables_dir),
               delays.delay_monthly_2025(spark, tables_dir),
               sales.sales_clean_keyed(spark, tables_dir)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
        assert "ArrowEvalPython" not in plan
    plan = _plan(incidents.incident_monthly_totals(spark, tables_dir))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "date_text" in read and "count_text" in read
    assert "system" not in read and "incident_type" not in read
    assert "partial_sum" in plan


def test_top_k_plans_as_take_ordered(spark, tables_dir):
    plan = _plan(incidents.top_systems(incidents.cleaned(spark, tables_dir)))
    assert "TakeOrderedAndProject" in plan


def test_numbering_range_partitions_rows(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("x"), "id")
    plan = _plan(number_rows(df, [F.col("x").asc(), F.col("id").asc()]))
    # Only the per-partition counts meet in one task; data rows never do.
    assert plan.count("SinglePartition") == 1
    assert "Window [" not in plan.split("BroadcastExchange")[0]
