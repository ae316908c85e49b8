"""Reference SQL (DuckDB) for the reports over several feeds."""

from daybook.plans.sql_text import (DELAY_STORED_CTE, INCIDENT_STORED_CTE, day_first_or_iso, is_decimal, missing, trim)


def _totals(feed: str, rows: str, date: str, place: str, kind: str, measure: str) -> str:
    spans = [("all", "NULL", "true"), ("year", f"strftime({date}, '%Y')", f"{date} IS NOT NULL"),
             ("month", f"strftime({date}, '%Y-%m')", f"{date} IS NOT NULL")]
    return "\nUNION ALL ".join(
        f"""SELECT '{feed}' AS feed, '{span}' AS span, {period} AS period, {item} AS type, count(*) AS n_lines,
  CAST(sum({measure}) AS BIGINT) AS total, count(DISTINCT {place}) AS n_places
FROM {rows} WHERE {where} GROUP BY ALL HAVING count(*) > 0"""
        for span, period, where in spans for item in (kind, "NULL"))


FEEDS_REPORT_TOTALS_SQL = f"""WITH {INCIDENT_STORED_CTE}, {DELAY_STORED_CTE}
{_totals('incidents', 'incident_clean_rows', 'incident_date', 'system', 'incident_type', 'count')}
UNION ALL {_totals('delays', 'delay_clean_rows', 'delay_date', 'corridor', 'delay_type', 'minutes')}"""


def _restated(feed: str, rows: str, date: str, measure: str) -> str:
    late = f"CAST(received_at AS DATE) >= date_trunc('month', {date}) + INTERVAL 1 MONTH"
    return f"""SELECT '{feed}' AS feed, strftime({date}, '%Y-%m') AS month,
  CAST(coalesce(sum({measure}) FILTER (NOT ({late})), 0) AS BIGINT) AS closing_total,
  count(*) FILTER ({late}) AS late_rows,
  CAST(coalesce(sum({measure}) FILTER ({late}), 0) AS BIGINT) AS late_total,
  CAST(coalesce(sum({measure}), 0) AS BIGINT) AS final_total,
  max(CAST(received_at AS DATE)) FILTER ({late}) AS last_change
FROM {rows} WHERE {date} IS NOT NULL GROUP BY 2"""


_DELAY_FIRSTS = """(SELECT * FROM delay_clean_rows QUALIFY row_number() OVER (
  PARTITION BY delay_date, corridor, delay_type ORDER BY received_at, source_file, line_no) = 1)"""

MONTHS_RESTATED_SQL = f"""WITH {INCIDENT_STORED_CTE}, {DELAY_STORED_CTE}
{_restated('incidents', 'incident_stored', 'incident_date', 'count')}
UNION ALL {_restated('delays', _DELAY_FIRSTS, 'delay_date', 'minutes')}"""


def _kinds(feed: str, log: str, field: str) -> str:
    text = f"CAST({field} AS VARCHAR)"
    return f"""SELECT '{feed}' AS feed, source_file, '{field}' AS field, CASE
  WHEN {missing(text)} THEN 'missing'
  WHEN {is_decimal(text)} THEN CASE WHEN try_cast({trim(text)} AS DOUBLE) = trunc(try_cast({trim(text)} AS DOUBLE))
    AND try_cast(trunc(try_cast({trim(text)} AS DOUBLE)) AS BIGINT) IS NOT NULL THEN 'whole' ELSE 'decimal' END
  WHEN {day_first_or_iso(text)} IS NOT NULL THEN 'date' ELSE 'text' END AS kind FROM {log}"""


FEEDS_TYPES_INFERRED_SQL = "WITH kinds AS (" + " UNION ALL ".join(
    _kinds(feed, log, field) for feed, log, fields in (
        ("incidents", "incident_log", ("date_text", "system", "incident_type", "count_text")),
        ("delays", "delay_log", ("date_text", "corridor", "delay_type", "minutes_text")),
        ("sales", "sales_log", ("date_text", "product", "quantity", "price", "total"))) for field in fields) + """),
counted AS (SELECT feed, source_file, field, count(*) FILTER (kind = 'missing') AS n_missing,
  count(*) FILTER (kind = 'whole') AS n_whole, count(*) FILTER (kind = 'decimal') AS n_decimal,
  count(*) FILTER (kind = 'date') AS n_date, count(*) FILTER (kind = 'text') AS n_text
  FROM kinds GROUP BY ALL)
SELECT feed, source_file, field, CASE WHEN n_text > 0 OR n_whole + n_decimal + n_date = 0 THEN 'string'
  WHEN n_date = 0 THEN if(n_decimal > 0, 'double', 'bigint') WHEN n_whole + n_decimal = 0 THEN 'date' ELSE 'string' END AS data_type,
  n_missing, n_whole, n_decimal, n_date, n_text FROM counted"""
