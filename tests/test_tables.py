"""Laws of the stored tables: keyed inserts, ids, replays, replace and append."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sources.tables import StoredTable, TableSpec, table_layout

SPEC = TableSpec(
    columns=(T.StructField("d", T.DateType()), T.StructField("k", T.StringType()),
             T.StructField("v", T.LongType())),
    key=("d", "k"), nulls_equal=False, id_column="id",
    extra=(T.StructField("seq", T.LongType()),))

NULLS_EQUAL = TableSpec(columns=SPEC.columns, key=("d", "k"), nulls_equal=True,
                        extra=SPEC.extra)

YEARLY = TableSpec(columns=SPEC.columns, key=SPEC.key, nulls_equal=False, id_column="id",
                   extra=SPEC.extra, year_of="d")

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)

# Rows in load order (seq); repeated keys, an exact repeat and null key parts.
ROWS = [(D1, "a", 1, 1), (D1, "a", 2, 2), (D2, "a", 3, 3), (D1, None, 4, 4), (D1, None, 4, 5),
        (None, "b", 5, 6), (None, "b", 6, 7), (D2, "a", 3, 8)]
SCHEMA = "d date, k string, v bigint, seq bigint"


def _batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _stored(table):
    return sorted((tuple(r) for r in table.read().collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_first_row_per_key_wins_and_null_keys_match_nothing(spark, schema):
    table = StoredTable(spark, f"{schema}.t", SPEC)
    res = table.insert_or_ignore(_batch(spark, ROWS), ["seq"])
    assert (res.offered, res.inserted, res.skipped) == (8, 6, 2)
    got = {(r.d, r.k): r.v for r in table.read().where("k IS NOT NULL AND d IS NOT NULL").collect()}
    assert got == {(D1, "a"): 1, (D2, "a"): 3}
    assert [r.id for r in table.read().orderBy("id").collect()] == [1, 2, 3, 4, 5, 6]
    ids = {r.seq: r.id for r in table.stored_rows().collect()}
    assert ids == {1: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6}
    again = table.insert_or_ignore(_batch(spark, ROWS), ["seq"])
    assert again.inserted == 4  # only rows with a null key part come in again
    assert max(r.id for r in table.read().collect()) == 10


def test_nulls_equal_rerun_inserts_nothing(spark, schema):
    table = StoredTable(spark, f"{schema}.t", NULLS_EQUAL)
    assert table.insert_or_ignore(_batch(spark, ROWS), ["seq"]).inserted == 4
    assert table.insert_or_ignore(_batch(spark, ROWS), ["seq"]).inserted == 0
    got = {(r.d, r.k): r.v for r in table.read().collect()}
    assert got == {(D1, "a"): 1, (D2, "a"): 3, (D1, None): 4, (None, "b"): 5}


@pytest.mark.parametrize("cut", [1, 3, 5, 7])
def test_batches_in_load_order_equal_one_load(spark, schema, cut):
    whole = StoredTable(spark, f"{schema}.whole", SPEC)
    whole.insert_or_ignore(_batch(spark, ROWS), ["seq"])
    parts = StoredTable(spark, f"{schema}.parts", SPEC)
    parts.insert_or_ignore(_batch(spark, ROWS[:cut]), ["seq"])
    parts.insert_or_ignore(_batch(spark, ROWS[cut:]), ["seq"])
    assert _stored(whole) == _stored(parts)


def test_ids_do_not_depend_on_partitioning(spark, schema):
    rows = [(D1 + dt.timedelta(days=i % 40), f"k{i % 7}", i, i) for i in range(500)]
    tables = []
    for n in (1, 5):
        tables.append(StoredTable(spark, f"{schema}.t{n}", SPEC))
        tables[-1].insert_or_ignore(_batch(spark, rows).repartition(n), ["seq"])
    assert _stored(tables[0]) == _stored(tables[1])


def test_a_load_that_stops_leaves_the_table_as_it_was(spark, schema):
    table = StoredTable(spark, f"{schema}.t", SPEC)
    table.insert_or_ignore(_batch(spark, ROWS[:2]), ["seq"])
    before = _stored(table)
    failing = _batch(spark, ROWS).withColumn("v", F.when(F.col("seq") < 8, F.col("v")).otherwise(F.raise_error("stopped")))
    for load in (lambda: table.insert_or_ignore(failing, ["seq"], "night"), lambda: table.append(failing, "night"),
                 lambda: table.replace(failing)):
        with pytest.raises(Exception, match="stopped"):
            load()
        assert _stored(table) == before
    table.insert_or_ignore(_batch(spark, ROWS), ["seq"], "night")
    whole = StoredTable(spark, f"{schema}.whole", SPEC)
    whole.insert_or_ignore(_batch(spark, ROWS[:2]), ["seq"])
    whole.insert_or_ignore(_batch(spark, ROWS), ["seq"])
    assert _stored(table) == _stored(whole)


def test_a_batch_that_is_run_again_replaces_itself(spark, schema):
    table = StoredTable(spark, f"{schema}.t", YEARLY)
    table.insert_or_ignore(_batch(spark, ROWS[:3]), ["seq"], "one")
    table.insert_or_ignore(_batch(spark, ROWS), ["seq"], "two")
    before = _stored(table)
    again = table.insert_or_ignore(_batch(spark, ROWS), ["seq"], "two")
    assert _stored(table) == before
    assert (again.offered, again.inserted) == (8, 4)


def test_another_session_finds_a_table_by_name(spark, schema):
    table = StoredTable(spark, f"{schema}.t", YEARLY)
    assert table.create_if_absent() and not table.create_if_absent()
    table.insert_or_ignore(_batch(spark, ROWS), ["seq"])
    assert not table.create_if_absent()
    later = spark.newSession()
    assert later.sql(f"SELECT count(*) FROM {schema}.t WHERE k = 'a'").first()[0] == 2
    found = [tuple(r) for r in table_layout(later, f"{schema}.t").orderBy("position").collect()]
    assert found == [("t", 1, "id", "bigint", False, 6, 0), ("t", 2, "d", "date", True, 6, 2),
                     ("t", 3, "k", "string", True, 6, 2), ("t", 4, "v", "bigint", False, 6, 0)]


def test_replace_hides_earlier_loads_and_append_doubles(spark, schema):
    spec = TableSpec(columns=SPEC.columns)
    table = StoredTable(spark, f"{schema}.t", spec)
    batch = _batch(spark, ROWS).drop("seq")
    table.append(batch)
    table.append(batch)
    assert table.read().count() == 16
    table.replace(batch.limit(3))
    assert table.read().count() == 3
    table.replace(batch)
    assert table.read().count() == 8


def test_empty_batches_store_nothing(spark, schema):
    table = StoredTable(spark, f"{schema}.t", SPEC)
    empty = _batch(spark, []).where("seq > 0")
    res = table.insert_or_ignore(empty, ["seq"])
    assert (res.offered, res.inserted) == (0, 0)
    table.insert_or_ignore(_batch(spark, ROWS[:2]), ["seq"])
    res = table.insert_or_ignore(_batch(spark, ROWS[:2]).where("seq < 0"), ["seq"])
    assert (res.offered, res.inserted) == (0, 0)
    assert table.read().count() == 1
    unkeyed = StoredTable(spark, f"{schema}.u", TableSpec(columns=SPEC.columns))
    assert unkeyed.append(empty.drop("seq")).inserted == 0
    assert unkeyed.read().count() == 0




def test_year_partitions_give_the_same_table(spark, schema):
    rows = [(D1 + dt.timedelta(days=(i * 37) % 400), f"k{i % 5}", i, i) for i in range(300)]
    rows += [(None, "k1", 999, 1000), (D1, None, 5, 1001)]
    plain = StoredTable(spark, f"{schema}.plain", SPEC)
    yearly = StoredTable(spark, f"{schema}.yearly", YEARLY)
    for table in (plain, yearly):
        table.insert_or_ignore(_batch(spark, rows[:150]), ["seq"])
        table.insert_or_ignore(_batch(spark, rows[100:]), ["seq"])
    assert _stored(plain) == _stored(yearly)
    year = yearly.read(2025)
    assert sorted(tuple(r) for r in year.collect()) == sorted(
        tuple(r) for r in plain.read().where("d >= '2025-01-01' AND d < '2026-01-01'").collect())
    plan = year._jdf.queryExecution().toString()
    assert "part_year" in plan


def test_days_of_unnumbered_rows_are_written_in_few_files(spark, schema):
    spec = TableSpec(columns=SPEC.columns, key=SPEC.key, nulls_equal=True)
    rows = [(D1 + dt.timedelta(days=i % 20), f"k{i}", i, i) for i in range(800)]
    table = StoredTable(spark, f"{schema}.t", spec)
    table.append(_batch(spark, rows).repartition(8).drop("seq"), day="d")
    assert table.read().count() == 800
    assert table.stored_rows().select("_metadata.file_path").distinct().count() <= 20 + 8  # 160 if each task had rows of each day
