"""Reference SQL (DuckDB) for the nightly load, over the three delivered-line views."""

from daybook.plans.sql_text import DELAY_STORED_CTE, INCIDENT_STORED_CTE, SALES_KEYED_STORED_CTE


def _feed(name: str, log: str, clean: str, stored: str) -> str:
    return f"""SELECT '{name}' AS feed, (SELECT count(DISTINCT source_file) FROM {log}) AS files,
  (SELECT count(*) FROM {log}) AS lines,
  (SELECT count(*) FROM {log}) - (SELECT count(*) FROM {clean}) AS rejected,
  (SELECT count(*) FROM {stored}) AS stored,
  (SELECT count(*) FROM {clean}) - (SELECT count(*) FROM {stored}) AS skipped"""


FEEDS_NIGHTLY_LOAD_SQL = f"""WITH {INCIDENT_STORED_CTE}, {DELAY_STORED_CTE}, {SALES_KEYED_STORED_CTE}
{_feed('incidents', 'incident_log', 'incident_clean_rows', 'incident_stored')} UNION ALL
{_feed('delays', 'delay_log', 'delay_clean_rows', 'delay_stored')} UNION ALL
{_feed('sales', 'sales_log', 'sales_keyed_clean', 'sales_keyed_stored')}"""

_COLUMNS = {
    "incidents": ("incident_stored", {"id": "bigint", "incident_date": "date", "system": "string", "incident_type": "string",
                                      "count": "bigint"}, ("incident_date", "system", "incident_type")),
    "delays": ("delay_stored", {"delay_date": "date", "corridor": "string", "delay_type": "string", "minutes": "bigint"},
               ("delay_date", "corridor", "delay_type")),
    "sales": ("sales_keyed_stored", {"sale_date": "date", "product": "string", "quantity": "bigint", "price": "double",
                                     "total": "double"}, ("sale_date", "product")),
}
STORED_TABLES_CATALOG_SQL = f"WITH {INCIDENT_STORED_CTE}, {DELAY_STORED_CTE}, {SALES_KEYED_STORED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {i + 1} AS position, '{column}' AS column_name, '{kind}' AS data_type,
  {column in key} AS in_key, count(*) AS n_rows, count(*) - count({column}) AS n_nulls FROM {rows}"""
    for name, (rows, columns, key) in _COLUMNS.items() for i, (column, kind) in enumerate(columns.items()))


def _deliveries(feed: str, log: str, clean: str, date: str, key: str, nulls_match: bool) -> str:
    first = f"row_number() OVER (PARTITION BY {date}, {key} ORDER BY received_at, source_file, line_no) = 1"
    stored = first if nulls_match else f"(system IS NULL OR {first})"
    return f"""SELECT '{feed}' AS feed, arrival_day, lines, lines - kept AS rejected, stored, kept - stored AS skipped FROM (
  SELECT CAST(received_at AS DATE) AS arrival_day, count(*) AS lines FROM {log} GROUP BY 1) LEFT JOIN (
  SELECT arrival_day, count(*) AS kept, count(*) FILTER (is_stored) AS stored FROM (
    SELECT CAST(received_at AS DATE) AS arrival_day, {stored} AS is_stored FROM {clean}) GROUP BY 1) USING (arrival_day)"""


# What a ledger of one delivery per feed and arrival day holds.
DAILY_DELIVERIES = f"""WITH {INCIDENT_STORED_CTE}, {DELAY_STORED_CTE}, {SALES_KEYED_STORED_CTE}
{_deliveries('incidents', 'incident_log', 'incident_clean_rows', 'incident_date', 'system, incident_type', False)}
UNION ALL {_deliveries('delays', 'delay_log', 'delay_clean_rows', 'delay_date', 'corridor, delay_type', True)}
UNION ALL {_deliveries('sales', 'sales_log', 'sales_keyed_clean', 'sale_date', 'product', True)}"""
