"""Reference SQL (DuckDB) for the incident reports, over a view ``incident_log``."""

from daybook.plans.sql_text import (INCIDENT_CLEAN_CTE, INCIDENT_STORED_CTE, LOAD_ORDER,
                                    day_first, day_first_or_iso, is_decimal, iso, label,
                                    measure, missing, month_first, trim)

INCIDENT_CLEAN_SQL = f"""WITH {INCIDENT_CLEAN_CTE}
SELECT source_file, line_no, incident_date, system, incident_type, count
FROM incident_clean_rows"""

INCIDENT_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {LOAD_ORDER}) AS INTEGER) AS position, *
FROM (SELECT * FROM incident_log ORDER BY {LOAD_ORDER} LIMIT 5)"""

INCIDENT_SHAPE_SQL = f"""WITH {INCIDENT_CLEAN_CTE}
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_rows, 7 AS n_cols FROM incident_log
UNION ALL
SELECT 'clean', CAST(count(*) AS BIGINT), 6 FROM incident_clean_rows"""

INCIDENT_COLUMN_TYPES_SQL = """
SELECT * FROM (VALUES (1, 'source_file', 'string'), (2, 'line_no', 'bigint'),
  (3, 'incident_date', 'date'), (4, 'system', 'string'), (5, 'incident_type', 'string'),
  (6, 'count', 'bigint')) AS t(position, column_name, data_type)
WHERE (SELECT count(*) FROM incident_log) >= 0"""

INCIDENT_MISSING_COUNTS_SQL = f"""WITH {INCIDENT_CLEAN_CTE}
SELECT 'before' AS stage, 'date' AS field,
       CAST(count(*) FILTER (WHERE {day_first_or_iso('date_text')} IS NULL) AS BIGINT) AS missing
FROM incident_log
UNION ALL SELECT 'before', 'system', CAST(count(*) FILTER (WHERE system IS NULL) AS BIGINT)
FROM incident_log
UNION ALL SELECT 'before', 'incident_type',
       CAST(count(*) FILTER (WHERE {missing('incident_type')}) AS BIGINT) FROM incident_log
UNION ALL SELECT 'before', 'count',
       CAST(count(*) FILTER (WHERE {missing('count_text')}) AS BIGINT) FROM incident_log
UNION ALL SELECT 'after', 'date', CAST(count(*) FILTER (WHERE incident_date IS NULL) AS BIGINT)
FROM incident_clean_rows
UNION ALL SELECT 'after', 'system', CAST(count(*) FILTER (WHERE system IS NULL) AS BIGINT)
FROM incident_clean_rows
UNION ALL SELECT 'after', 'incident_type',
       CAST(count(*) FILTER (WHERE incident_type IS NULL) AS BIGINT) FROM incident_clean_rows
UNION ALL SELECT 'after', 'count', CAST(count(*) FILTER (WHERE count IS NULL) AS BIGINT)
FROM incident_clean_rows"""

INCIDENT_DISTINCT_TYPES_SQL = f"""WITH {INCIDENT_CLEAN_CTE},
firsts AS (SELECT incident_type, min(({LOAD_ORDER})) AS first_seen
           FROM incident_clean_rows GROUP BY incident_type)
SELECT CAST(row_number() OVER (ORDER BY first_seen) AS INTEGER) AS position, incident_type
FROM firsts"""

INCIDENT_TYPE_TOTALS_SQL = f"""WITH {INCIDENT_CLEAN_CTE},
t AS (SELECT incident_type, CAST(sum(count) AS BIGINT) AS total
      FROM incident_clean_rows GROUP BY incident_type)
SELECT CAST(row_number() OVER (ORDER BY total DESC, incident_type) AS INTEGER) AS rank,
       incident_type, total
FROM t"""

INCIDENT_MONTH_CALENDAR_2025_SQL = f"""WITH {INCIDENT_CLEAN_CTE},
months AS (SELECT strftime(m, '%Y-%m') AS month
           FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)),
sums AS (SELECT strftime(incident_date, '%Y-%m') AS month, sum(count) AS s
         FROM incident_clean_rows
         WHERE incident_date >= DATE '2025-01-01' AND incident_date < DATE '2026-01-01'
         GROUP BY 1)
SELECT months.month, CAST(coalesce(s, 0) AS BIGINT) AS total
FROM months LEFT JOIN sums USING (month)"""

INCIDENT_MONTHLY_TOTALS_SQL = f"""WITH {INCIDENT_CLEAN_CTE}
SELECT strftime(incident_date, '%Y-%m') AS month, CAST(sum(count) AS BIGINT) AS total
FROM incident_clean_rows GROUP BY 1"""

INCIDENT_LABEL_VARIANTS_SQL = f"""
SELECT incident_type AS raw_type, {label('incident_type')} AS normalised_type,
       CAST(count(*) AS BIGINT) AS n_rows
FROM incident_log GROUP BY incident_type"""

INCIDENT_ROW_POSITIONS_SQL = f"""WITH {INCIDENT_CLEAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY {LOAD_ORDER}) - 1 AS BIGINT) AS position,
       source_file, line_no, incident_date, system, incident_type, count
FROM incident_clean_rows"""

INCIDENT_QUARANTINE_SQL = f"""
SELECT source_file, line_no, date_text, count_text,
       CASE WHEN {day_first_or_iso('date_text')} IS NULL THEN 'bad_date' ELSE 'bad_count' END
         AS reason
FROM incident_log
WHERE {day_first_or_iso('date_text')} IS NULL
   OR (NOT {missing('count_text')} AND NOT {is_decimal('count_text')})"""

INCIDENT_LOAD_KEYED_SQL = f"""WITH {INCIDENT_STORED_CTE}
SELECT id, incident_date, system, incident_type, count FROM incident_stored"""

INCIDENT_LOAD_REPORT_SQL = f"""WITH {INCIDENT_STORED_CTE},
files AS (SELECT DISTINCT source_file FROM incident_log),
offered AS (SELECT source_file, count(*) AS n FROM incident_clean_rows GROUP BY 1),
inserted AS (SELECT source_file, count(*) AS n FROM incident_stored GROUP BY 1)
SELECT files.source_file, CAST(coalesce(o.n, 0) AS BIGINT) AS offered,
       CAST(coalesce(i.n, 0) AS BIGINT) AS inserted,
       CAST(coalesce(o.n, 0) - coalesce(i.n, 0) AS BIGINT) AS skipped
FROM files LEFT JOIN offered o USING (source_file) LEFT JOIN inserted i USING (source_file)"""

INCIDENT_YEAR_TOTAL_2025_SQL = f"""WITH {INCIDENT_STORED_CTE}
SELECT CAST(sum(count) AS BIGINT) AS total FROM incident_stored
WHERE incident_date >= DATE '2025-01-01' AND incident_date < DATE '2026-01-01'"""

INCIDENT_TOP3_SYSTEMS_2025_SQL = f"""WITH {INCIDENT_STORED_CTE},
t AS (SELECT system, CAST(sum(count) AS BIGINT) AS total FROM incident_stored
      WHERE incident_date >= DATE '2025-01-01' AND incident_date < DATE '2026-01-01'
      GROUP BY system)
SELECT CAST(row_number() OVER (ORDER BY total DESC, system ASC NULLS LAST) AS INTEGER) AS rank,
       system, total
FROM t ORDER BY total DESC, system ASC NULLS LAST LIMIT 3"""

INCIDENT_REPORT_SQL = INCIDENT_TOP3_SYSTEMS_2025_SQL

INCIDENT_SYSTEM_YEAR_SUMMARY_SQL = f"""WITH {INCIDENT_STORED_CTE},
t AS (SELECT system, CAST(sum(count) AS BIGINT) AS total FROM incident_stored
      WHERE incident_date >= DATE '2025-01-01' AND incident_date < DATE '2026-01-01'
      GROUP BY system)
SELECT CAST(row_number() OVER (ORDER BY total DESC, system ASC NULLS LAST) AS INTEGER) AS rank,
       system, total
FROM t"""

INCIDENT_TOP3_SYSTEMS_BY_YEAR_SQL = f"""WITH {INCIDENT_STORED_CTE},
t AS (SELECT CAST(year(incident_date) AS INTEGER) AS year, system,
             CAST(sum(count) AS BIGINT) AS total
      FROM incident_stored WHERE incident_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT year, CAST(row_number() OVER (PARTITION BY year
                   ORDER BY total DESC, system ASC NULLS LAST) AS INTEGER) AS rank, system, total
      FROM t)
SELECT year, rank, system, total FROM r WHERE rank <= 3"""

INCIDENT_DATES_INFERRED_SQL = f"""
WITH first AS (
  SELECT {trim('date_text')} AS t FROM incident_log WHERE NOT {missing('date_text')}
  ORDER BY {LOAD_ORDER} LIMIT 1),
fmt AS (
  SELECT CASE WHEN {iso('t')} IS NOT NULL THEN 'yyyy-MM-dd'
              WHEN {month_first('t')} IS NOT NULL THEN 'M/d/yyyy'
              ELSE 'd/M/yyyy' END AS date_format FROM first
  UNION ALL SELECT 'd/M/yyyy' WHERE NOT EXISTS (SELECT 1 FROM first)),
parsed AS (
  SELECT CASE (SELECT date_format FROM fmt)
           WHEN 'yyyy-MM-dd' THEN {iso('date_text')}
           WHEN 'M/d/yyyy' THEN {month_first('date_text')}
           ELSE {day_first('date_text')} END AS d,
         {measure('count_text')} AS n
  FROM incident_log)
SELECT (SELECT date_format FROM fmt) AS date_format,
       CAST(count(*) AS BIGINT) AS rows_kept, CAST(coalesce(sum(n), 0) AS BIGINT) AS count_total
FROM parsed WHERE d IS NOT NULL"""

INCIDENT_ARRIVAL_LAG_SQL = f"""WITH {INCIDENT_CLEAN_CTE},
files AS (SELECT source_file, min(CAST(received_at AS DATE)) AS arrival_date
          FROM incident_log GROUP BY source_file),
per_file AS (
  SELECT source_file, count(*) AS n_dated,
         count(*) FILTER (WHERE date_diff('day', incident_date, CAST(received_at AS DATE)) > 7)
           AS n_late,
         count(*) FILTER (WHERE date_diff('day', incident_date, CAST(received_at AS DATE)) < 0)
           AS n_future,
         max(date_diff('day', incident_date, CAST(received_at AS DATE))) AS max_lag_days
  FROM incident_clean_rows GROUP BY source_file)
SELECT files.source_file, arrival_date, CAST(coalesce(n_dated, 0) AS BIGINT) AS n_dated,
       CAST(coalesce(n_late, 0) AS BIGINT) AS n_late,
       CAST(coalesce(n_future, 0) AS BIGINT) AS n_future,
       CAST(max_lag_days AS INTEGER) AS max_lag_days
FROM files LEFT JOIN per_file USING (source_file)"""

INCIDENT_TABLE_EXPORT_SQL = f"""WITH {INCIDENT_STORED_CTE}
SELECT CAST(year(incident_date) AS INTEGER) AS year, id, incident_date, system, incident_type, count
FROM incident_stored"""

INCIDENT_RUN_SUMMARY_SQL = f"""
SELECT 'shape' AS section, 1 AS position, 'rows' AS item, count(*) AS value FROM incident_log
UNION ALL SELECT 'shape', 2, 'columns', 7
UNION ALL SELECT 'types', position, incident_type, NULL FROM ({INCIDENT_DISTINCT_TYPES_SQL})
UNION ALL SELECT 'type_totals', rank, incident_type, total FROM ({INCIDENT_TYPE_TOTALS_SQL})
UNION ALL SELECT 'months_2025', CAST(month[6:7] AS INTEGER), month, total
          FROM ({INCIDENT_MONTH_CALENDAR_2025_SQL})
UNION ALL SELECT 'inserted', 1, 'rows', count(*) FROM ({INCIDENT_LOAD_KEYED_SQL})
UNION ALL SELECT 'total_2025', 1, 'total', total FROM ({INCIDENT_YEAR_TOTAL_2025_SQL})
UNION ALL SELECT 'top_systems_2025', rank, system, total FROM ({INCIDENT_TOP3_SYSTEMS_2025_SQL})"""

# What the stream's quarantine table holds once every file has been loaded.
UNDATED_LINES = f"""
SELECT source_file, line_no, date_text, system, incident_type, count_text FROM incident_log
WHERE {day_first_or_iso('date_text')} IS NULL"""

INCIDENT_COUNT_CONFLICTS_SQL = f"""WITH {INCIDENT_STORED_CTE}
SELECT s.id, s.incident_date, s.system, s.incident_type, s.count, count(*) AS n_lines, min(c.count) AS min_count,
  max(c.count) AS max_count, arg_max(c.count, (c.received_at, c.source_file, c.line_no)) AS last_count
FROM incident_stored s JOIN incident_clean_rows c USING (incident_date, system, incident_type)
GROUP BY ALL HAVING min(c.count) < max(c.count)"""
