"""Whole jobs: what they report, store and export. All lines and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators import clean as C
from daybook.plans import delay_sql, delays, incidents, sales, sales_sql, training
from daybook.sources.export import export_by_year, read_exported_years
from daybook.sources.logs import SALES
from daybook.sources.tables import StoredTable, TableSpec
from tests.oracle import assert_matches, duck

ARRIVED = dt.datetime(2025, 1, 2, 3, 4, 5, 678901)


def test_delay_job_reports(spark, scratch, odd_dir, schema):
    job = delays.run_delay_job(spark, delays.lines(spark, odd_dir),
                               delays.delay_table(spark, f"{schema}.t"), f"{scratch}/top")
    con = duck(odd_dir)
    for result, sql in [(job.missing_counts, delay_sql.DELAY_MISSING_COUNTS_SQL),
                        (job.distinct_types, delay_sql.DELAY_DISTINCT_TYPES_SQL),
                        (job.type_totals, delay_sql.DELAY_TYPE_TOTALS_SQL),
                        (job.monthly, delay_sql.DELAY_MONTHLY_2025_SQL),
                        (job.stored, delay_sql.DELAY_LOAD_KEYED_SQL),
                        (job.year_total, delay_sql.DELAY_YEAR_TOTAL_2025_SQL)]:
        assert_matches(result, con, sql)


def test_sales_job_reports(spark, scratch, odd_dir, capsys, schema):
    job = sales.run_keyed_sales_job(spark, sales.lines(spark, odd_dir), sales.keyed_table(spark, f"{schema}.t"))
    con = duck(odd_dir)
    for result, sql in [(job.quantity_by_product, sales_sql.SALES_QUANTITY_BY_PRODUCT_SQL),
                        (job.monthly, sales_sql.SALES_MONTHLY_2023_SQL),
                        (job.year_total_text, sales_sql.SALES_YEAR_TOTAL_TEXT_SQL)]:
        assert_matches(result, con, sql)
    assert "Sales in 2023" in capsys.readouterr().out
    sales.run_replace_sales_job(spark, f"{scratch}/never", sales.sales_table(spark, f"{schema}.r"))
    assert f"No sales file at {scratch}/never" in capsys.readouterr().out


def test_incident_job_gives_the_same_answer_again(spark, scratch, odd_dir, schema):
    table = incidents.incident_table(spark, f"{schema}.t")
    first, again = [incidents.run_incident_job(spark, incidents.lines(spark, odd_dir), table, f"{scratch}/top{n}")
                    for n in (1, 2)]
    assert first.load.inserted > 0 == again.load.inserted
    assert first.top_systems.collect() == again.top_systems.collect()
    assert first.year_total.collect() == again.year_total.collect()


def test_export_keeps_every_text_and_no_folder_is_written_twice(spark, scratch):
    texts = [None, "", "NA", "null", 'a "b", c', "back\\slash", "two\nlines", " padded\t", "é", '"', "\\", "\\\""]
    schema = T.StructType().add("id", "long").add("day", "date").add("text", "string")
    rows = [(i, dt.date(2024 + i % 2, 5, 1), text) for i, text in enumerate(texts)]
    path = os.path.join(scratch, "export")
    folder = export_by_year(spark.createDataFrame(rows, schema), path, "day")
    with pytest.raises(AnalysisException):
        export_by_year(spark.createDataFrame(rows[:1], schema), path, "day")
    assert {"year=2024", "year=2025"} <= set(os.listdir(folder))
    back = read_exported_years(spark, path, schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == [(day.year, i, day, text) for i, day, text in rows]


def test_replacing_can_change_the_layout(spark, scratch, tables_dir, schema):
    clean = sales.clean_replace(sales.lines(spark, tables_dir))
    sales.sales_table(spark, f"{schema}.t").replace(clean)
    plain = StoredTable(spark, f"{schema}.t", TableSpec(columns=(T.StructField("product", T.StringType()),)))
    plain.replace(clean)
    assert plain.read().columns == ["product"] and plain.read().count() == clean.count()
    plain.replace(clean.limit(0))
    assert plain.read().count() == 0


def test_totals_are_filled_and_repaired(spark):
    rows = [("f", i, ARRIVED, "1/2/2023", "pen", q, p, t) for i, (q, p, t) in enumerate(
        [(2.0, 10.0, None), (2.0, 10.0, 20.0), (2.0, 10.0, 20.0000001), (None, 10.0, 5.0), (3.0, None, float("nan"))])]
    found = C.repaired_totals(spark.createDataFrame(rows, SALES.schema)).orderBy("line_no").collect()
    assert [(r.total, r.action) for r in found] == [
        (20.0, "filled"), (20.0, "kept"), (20.0, "repaired"), (0.0, "repaired"), (30.0, "filled")]


def test_holdout_scores_the_weights_after_the_last_update(spark, tables_dir):
    found = {r.split: r for r in training.delay_risk_holdout(spark, tables_dir).collect()}
    days = training.training_rows(spark, tables_dir, "n3")
    before = days.where(F.col("day") < "2025-01-01")
    p = training.PRESETS["n3"]
    longer = training.M.fit(before, training.initial_network(spark, tables_dir, "n3"), p.loss, p.optimizer, p.lr,
                            p.epochs + 1, p.dim)
    assert found["train"].loss == pytest.approx(longer.history[-1][1])
    assert found["train"].n_rows == before.count() and found["test"].n_rows == days.count() - before.count()
    none = {r.split: r for r in training.delay_risk_holdout(spark, tables_dir, dt.date(1900, 1, 1)).collect()}
    assert none["train"].n_rows == 0 and none["train"].loss is None and none["test"].n_rows == days.count()
