"""Reference SQL (DuckDB) for the delay reports, over a view ``delay_log``."""

from daybook.plans.sql_text import (DELAY_CLEAN_CTE, DELAY_STORED_CTE, LOAD_ORDER,
                                    day_first_or_iso, is_decimal, missing)

_Y2025 = "delay_date >= DATE '2025-01-01' AND delay_date < DATE '2026-01-01'"

DELAY_CLEAN_SQL = f"""WITH {DELAY_CLEAN_CTE}
SELECT source_file, line_no, delay_date, corridor, delay_type, minutes FROM delay_clean_rows"""

DELAY_MISSING_COUNTS_SQL = f"""WITH {DELAY_CLEAN_CTE}
SELECT 'before' AS stage, 'date' AS field,
       CAST(count(*) FILTER (WHERE {day_first_or_iso('date_text')} IS NULL) AS BIGINT) AS missing
FROM delay_log
UNION ALL SELECT 'before', 'corridor', CAST(count(*) FILTER (WHERE corridor IS NULL) AS BIGINT)
FROM delay_log
UNION ALL SELECT 'before', 'delay_type',
       CAST(count(*) FILTER (WHERE {missing('delay_type')}) AS BIGINT) FROM delay_log
UNION ALL SELECT 'before', 'minutes',
       CAST(count(*) FILTER (WHERE {missing('minutes_text')} OR NOT {is_decimal('minutes_text')})
            AS BIGINT) FROM delay_log
UNION ALL SELECT 'after', 'date', CAST(count(*) FILTER (WHERE delay_date IS NULL) AS BIGINT)
FROM delay_clean_rows
UNION ALL SELECT 'after', 'corridor', CAST(count(*) FILTER (WHERE corridor IS NULL) AS BIGINT)
FROM delay_clean_rows
UNION ALL SELECT 'after', 'delay_type',
       CAST(count(*) FILTER (WHERE delay_type IS NULL) AS BIGINT) FROM delay_clean_rows
UNION ALL SELECT 'after', 'minutes', CAST(count(*) FILTER (WHERE minutes IS NULL) AS BIGINT)
FROM delay_clean_rows"""

DELAY_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {LOAD_ORDER}) AS INTEGER) AS position,
       date_text, corridor, delay_type, minutes_text,
       (SELECT CAST(count(*) AS BIGINT) FROM delay_log) AS n_rows, 7 AS n_cols
FROM (SELECT * FROM delay_log ORDER BY {LOAD_ORDER} LIMIT 5)"""

DELAY_TYPE_TOTALS_SQL = f"""WITH {DELAY_CLEAN_CTE}
SELECT delay_type, CAST(sum(minutes) AS BIGINT) AS total FROM delay_clean_rows
GROUP BY delay_type"""

DELAY_DISTINCT_TYPES_SQL = f"""WITH {DELAY_CLEAN_CTE},
firsts AS (SELECT delay_type, min(({LOAD_ORDER})) AS first_seen
           FROM delay_clean_rows GROUP BY delay_type)
SELECT CAST(row_number() OVER (ORDER BY first_seen) AS INTEGER) AS position, delay_type
FROM firsts"""

DELAY_MONTHLY_2025_SQL = f"""WITH {DELAY_CLEAN_CTE}
SELECT strftime(delay_date, '%Y-%m') AS month, CAST(sum(minutes) AS BIGINT) AS total
FROM delay_clean_rows WHERE {_Y2025} GROUP BY 1"""

DELAY_MONTH_CALENDAR_2025_SQL = f"""WITH {DELAY_CLEAN_CTE},
months AS (SELECT strftime(m, '%Y-%m') AS month
           FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)),
sums AS (SELECT strftime(delay_date, '%Y-%m') AS month, sum(minutes) AS s
         FROM delay_clean_rows WHERE {_Y2025} GROUP BY 1)
SELECT months.month, CAST(coalesce(s, 0) AS BIGINT) AS total
FROM months LEFT JOIN sums USING (month)"""

DELAY_RESAMPLED_2025_SQL = f"""WITH {DELAY_CLEAN_CTE},
sums AS (SELECT date_trunc('month', delay_date) AS m, sum(minutes) AS s
         FROM delay_clean_rows WHERE {_Y2025} GROUP BY 1),
months AS (SELECT g.m FROM (SELECT min(m) AS a, max(m) AS b FROM sums) bounds,
           generate_series(bounds.a, bounds.b, INTERVAL 1 MONTH) g(m)
           WHERE bounds.a IS NOT NULL)
SELECT strftime(months.m, '%Y-%m') AS month, CAST(coalesce(s, 0) AS BIGINT) AS total
FROM months LEFT JOIN sums ON CAST(months.m AS DATE) = CAST(sums.m AS DATE)"""

DELAY_LOAD_KEYED_SQL = f"""WITH {DELAY_STORED_CTE}
SELECT delay_date, corridor, delay_type, minutes FROM delay_stored"""

DELAY_LOAD_REPORT_SQL = f"""WITH {DELAY_STORED_CTE}
SELECT CAST((SELECT count(*) FROM delay_clean_rows) AS BIGINT) AS offered,
       CAST((SELECT count(*) FROM delay_stored) AS BIGINT) AS inserted,
       CAST((SELECT count(*) FROM delay_clean_rows) - (SELECT count(*) FROM delay_stored)
            AS BIGINT) AS skipped,
       CAST(0 AS BIGINT) AS inserted_on_rerun"""

DELAY_YEAR_TOTAL_2025_SQL = f"""WITH {DELAY_STORED_CTE}
SELECT CAST(sum(minutes) AS BIGINT) AS total FROM delay_stored WHERE {_Y2025}"""

DELAY_TOP5_CORRIDORS_2025_SQL = f"""WITH {DELAY_STORED_CTE},
t AS (SELECT corridor, CAST(sum(minutes) AS BIGINT) AS total FROM delay_stored
      WHERE {_Y2025} GROUP BY corridor)
SELECT CAST(row_number() OVER (ORDER BY total DESC, corridor) AS INTEGER) AS rank,
       corridor, total
FROM t ORDER BY total DESC, corridor LIMIT 5"""

DELAY_REPORT_SQL = DELAY_TOP5_CORRIDORS_2025_SQL

DELAY_CORRIDOR_YEAR_SUMMARY_SQL = f"""WITH {DELAY_STORED_CTE},
t AS (SELECT corridor, CAST(sum(minutes) AS BIGINT) AS total FROM delay_stored
      WHERE {_Y2025} GROUP BY corridor)
SELECT CAST(row_number() OVER (ORDER BY total DESC, corridor) AS INTEGER) AS rank,
       corridor, total
FROM t"""

CORRIDOR_DAY_DELAYS_SQL = f"""WITH {DELAY_STORED_CTE}
SELECT d.metric_id, d.corridor, d.day, d.avg_speed_kmh, d.incidents_reported, d.rainfall_mm,
       d.event_intensity, d.high_delay, count(s.corridor) AS n_delays,
       CAST(coalesce(sum(s.minutes), 0) AS BIGINT) AS delay_minutes
FROM corridor_days d LEFT JOIN delay_stored s ON s.delay_date = d.day AND s.corridor = d.corridor
GROUP BY ALL"""
