"""Incremental loads: every arrival day of delivered files is a batch of its own.

Normally one day is new. Days that are waiting, for instance in a first load, are taken
in one pass: a key goes to the first row in load order that has it, hence to the earliest
day, so the table is the same as after loading day after day, and so are the rows counted
for each day. Files that the table has taken already are left out, so a rerun resumes
where it stopped and a file that turns up for an earlier day is still loaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.profile import shown
from daybook.sources.deliveries import Deliveries, load_new_files
from daybook.sources.tables import StoredTable


def load_by_arrival_day(raw: DataFrame, clean: Callable[[DataFrame], DataFrame],
                        table: StoredTable, order: list[str]) -> DataFrame:
    """Insert new delivered lines, each arrival day (of ``received_at``) into its own partitions.

    ``clean`` turns delivered lines into rows of the table. Prints and returns the rows
    offered and inserted per arrival day, also for days whose lines cleaning dropped.
    """
    batch = load_new_files(table, raw, clean, order, by_day=True).batch
    counts = Deliveries(table).loads.batch_rows(batch)
    return shown("Rows inserted per arrival day", counts.select(
        "arrival_day", (F.col("stored") + F.col("skipped")).alias("offered"),
        F.col("stored").alias("inserted")).orderBy("arrival_day"))
