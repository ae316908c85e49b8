"""Ad hoc SQL over the stored incident, delay and sales tables.

The keyed tables are registered as temporary views (``stored_incidents``,
``stored_delays``, ``stored_sales``) and questions are asked in Spark SQL, with
named parameters for values, so Catalyst plans them like any other query:
filters on dates reach the Parquet scans and only the columns a question uses
are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import clean as C
from daybook.plans import delays as D
from daybook.plans import incidents as I
from daybook.plans import sales as S
from daybook.session import fresh_table
from daybook.sources.tables import StoredTable

VIEW_NAMES = {"incidents": "stored_incidents", "delays": "stored_delays",
              "sales": "stored_sales"}

# Rows and totals per table and calendar year (undated delay and sales rows
# form a null year).
YEARLY_TOTALS_SQL = """
SELECT 'incidents' AS table_name, year(incident_date) AS year,
       count(*) AS n_rows, sum(count) AS total
FROM stored_incidents GROUP BY year(incident_date)
UNION ALL
SELECT 'delays', year(delay_date), count(*), sum(minutes)
FROM stored_delays GROUP BY year(delay_date)
UNION ALL
SELECT 'sales', year(sale_date), count(*), sum(quantity)
FROM stored_sales GROUP BY year(sale_date)
"""


def register_stored_views(tables: dict[str, StoredTable]) -> None:
    """Expose stored tables as temporary views under the names in ``VIEW_NAMES``."""
    for name, table in tables.items():
        table.read().createOrReplaceTempView(VIEW_NAMES.get(name, name))


def sql_query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run one question in Spark SQL; ``args`` binds ``:name`` parameters."""
    return spark.sql(sql, args=args or {})


def load_all(spark: SparkSession, tables_dir: str) -> dict[str, StoredTable]:
    """Keyed loads of the three delivered-line tables into fresh tables."""
    incidents = I.incident_table(spark, fresh_table(spark, "incidents"))
    I.load_keyed(incidents, I.cleaned(spark, tables_dir))
    delays = D.delay_table(spark, fresh_table(spark, "delays"))
    D.load_keyed(delays, D.cleaned(spark, tables_dir))
    sales = S.keyed_table(spark, fresh_table(spark, "sales"))
    S.load_keyed(sales, C.clean_sales_keyed(S.lines(spark, tables_dir)))
    return {"incidents": incidents, "delays": delays, "sales": sales}


def stored_table_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and totals per stored table and year, asked as SQL over the stored views."""
    register_stored_views(load_all(spark, tables_dir))
    return sql_query(spark, YEARLY_TOTALS_SQL)
