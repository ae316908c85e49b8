"""The streaming loads run over the delivered-line tables.

Each function hands the table's lines on as CSV files, one delivery after the other in
order of arrival, runs the stream after each delivery, and returns the stored table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans import delays as D
from daybook.plans import incidents as I
from daybook.plans import sales as S
from daybook.session import fresh_location, fresh_table
from daybook.sources.logs import DELAYS, INCIDENTS, SALES, LogKind, read_log
from daybook.sources.tables import StoredTable
