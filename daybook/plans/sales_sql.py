"""Reference SQL (DuckDB) for the sales reports, over a view ``sales_log``."""

from daybook.plans.sql_text import (SALES_KEYED_CLEAN_CTE, SALES_KEYED_STORED_CTE,
                                    SALES_PRICE_MEAN_CTE, day_first_or_iso, iso, nan_null, sales_fixed_cte)

_Y2023 = "sale_date >= DATE '2023-01-01' AND sale_date < DATE '2024-01-01'"
_REPLACE = sales_fixed_cte(strict_day_first=True)
_APPEND = sales_fixed_cte(strict_day_first=False)

SALES_PRICE_MEAN_SQL = f"""WITH {SALES_PRICE_MEAN_CTE}
SELECT mean_price, CAST(n_priced AS BIGINT) AS n_priced FROM sales_price_stats"""

SALES_CLEAN_KEYED_SQL = f"""WITH {SALES_KEYED_CLEAN_CTE}
SELECT source_file, line_no, sale_date, product, quantity, price, total FROM sales_keyed_clean"""

SALES_TOTAL_MISMATCHES_SQL = f"""WITH {SALES_KEYED_CLEAN_CTE}
SELECT source_file, line_no, delivered_total, total AS computed_total FROM sales_keyed_clean
WHERE delivered_total IS NULL OR (total IS NULL AND delivered_total IS NOT NULL)
   OR abs(delivered_total - total) > 0.005"""

SALES_QUANTITY_BY_PRODUCT_SQL = f"""WITH {SALES_KEYED_CLEAN_CTE}
SELECT product, sum(quantity) AS quantity FROM sales_keyed_clean GROUP BY product"""

SALES_MONTHLY_2023_SQL = f"""WITH {SALES_KEYED_CLEAN_CTE}
SELECT strftime(sale_date, '%Y-%m') AS month, coalesce(sum(total), 0.0) AS total
FROM sales_keyed_clean WHERE {_Y2023} GROUP BY 1"""

SALES_LOAD_KEYED_SQL = f"""WITH {SALES_KEYED_STORED_CTE}
SELECT sale_date, product, quantity, price, total FROM sales_keyed_stored"""

SALES_STORED_YEAR_TOTAL_2023_SQL = f"""WITH {SALES_KEYED_STORED_CTE}
SELECT sum(total) AS total FROM sales_keyed_stored WHERE {_Y2023}"""

SALES_STORED_PRODUCT_SUMMARY_2023_SQL = f"""WITH {SALES_KEYED_STORED_CTE},
t AS (SELECT product, CAST(sum(quantity) AS BIGINT) AS quantity FROM sales_keyed_stored
      WHERE {_Y2023} GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, product) AS INTEGER) AS rank,
       product, quantity FROM t"""

SALES_REPORT_KEYED_SQL = SALES_STORED_PRODUCT_SUMMARY_2023_SQL

SALES_YEAR_TOTAL_TEXT_SQL = f"""WITH {SALES_KEYED_STORED_CTE}
SELECT CASE WHEN t IS NULL THEN NULL
            ELSE printf('%.2f', round(CAST(t AS DECIMAL(38, 10)), 2)) END AS total_text
FROM (SELECT sum(total) AS t FROM sales_keyed_stored WHERE {_Y2023})"""

SALES_CLEAN_REPLACE_SQL = f"""WITH {_REPLACE}
SELECT * FROM sales_replace_clean"""

SALES_LOAD_REPLACE_SQL = f"""WITH {_REPLACE}
SELECT sale_date, product, quantity, price, total FROM sales_replace_clean"""

SALES_RANKED_QUANTITY_SQL = f"""WITH {_REPLACE},
t AS (SELECT product, sum(quantity) AS quantity FROM sales_replace_clean GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, product) AS INTEGER) AS rank,
       product, quantity FROM t"""

SALES_RESAMPLED_2023_SQL = f"""WITH {_REPLACE},
sums AS (SELECT date_trunc('month', sale_date) AS m, sum(total) AS s
         FROM sales_replace_clean WHERE {_Y2023} GROUP BY 1),
months AS (SELECT g.m FROM (SELECT min(m) AS a, max(m) AS b FROM sums) bounds,
           generate_series(bounds.a, bounds.b, INTERVAL 1 MONTH) g(m)
           WHERE bounds.a IS NOT NULL)
SELECT strftime(months.m, '%Y-%m') AS month, coalesce(s, 0.0) AS total
FROM months LEFT JOIN sums ON CAST(months.m AS DATE) = CAST(sums.m AS DATE)"""

SALES_REPORT_REPLACE_SQL = f"""WITH {_REPLACE},
t AS (SELECT product, sum(quantity) AS quantity FROM sales_replace_clean
      WHERE {_Y2023} GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, product) AS INTEGER) AS rank,
       product, quantity FROM t"""

SALES_MISSING_FILE_RUN_SQL = f"""WITH {_REPLACE}
SELECT sale_date, product, quantity, price, total FROM sales_replace_clean WHERE false"""

SALES_LOAD_APPEND_SQL = f"""WITH {_APPEND}
SELECT sale_date, product, quantity, price, total FROM sales_append_clean"""

SALES_MONTHLY_ALL_YEARS_SQL = f"""WITH {_APPEND}
SELECT strftime(sale_date, '%Y-%m') AS month, sum(total) AS total
FROM sales_append_clean WHERE sale_date IS NOT NULL GROUP BY 1"""

SALES_REPORT_APPEND_SQL = f"""WITH {_APPEND},
t AS (SELECT product, sum(quantity) AS quantity FROM sales_append_clean
      WHERE {_Y2023} GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, product) AS INTEGER) AS rank,
       product, quantity FROM t"""

SALES_READ_DATED_SQL = f"""
SELECT source_file, line_no, {day_first_or_iso('date_text')} AS sale_date,
       strftime({day_first_or_iso('date_text')}, '%Y-%m') AS month, product,
       {nan_null('quantity')} AS quantity, {nan_null('price')} AS price, {nan_null('total')} AS total
FROM sales_log"""

SALES_TOTAL_REPAIR_SQL = f"""WITH {SALES_KEYED_CLEAN_CTE}
SELECT source_file, line_no, delivered_total, total,
       CASE WHEN delivered_total IS NULL THEN 'filled'
            WHEN total IS DISTINCT FROM delivered_total THEN 'repaired' ELSE 'kept' END AS action
FROM sales_keyed_clean"""

SALES_REPLACED_TOTAL_2023_SQL = f"""WITH {_REPLACE}
SELECT count(*) AS n_rows, sum(total) AS total FROM sales_replace_clean
WHERE CAST(sale_date AS VARCHAR) LIKE '2023%'"""


def _by_year(name: str, rows: str, where: str = "true") -> str:
    return f"""{name} AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, sum({nan_null('total')}) AS {name}
  FROM {rows} WHERE sale_date IS NOT NULL AND {where} GROUP BY 1)"""


_LINE = "(source_file, line_no) IN (SELECT (source_file, line_no) FROM sales_log WHERE {})"
SALES_TOTALS_RECONCILED_SQL = f"""WITH {SALES_KEYED_STORED_CTE}, {_REPLACE}, {_APPEND},
{_by_year('replace_total', 'sales_replace_clean')},
{_by_year('iso_dates', 'sales_append_clean', _LINE.format(iso('date_text') + ' IS NOT NULL'))},
{_by_year('append_total', 'sales_append_clean')},
{_by_year('mean_prices', 'sales_keyed_clean', _LINE.format(nan_null('price') + ' IS NULL'))},
{_by_year('cleaned_total', 'sales_keyed_clean')}, {_by_year('keyed_total', 'sales_keyed_stored')}
SELECT year, coalesce(replace_total, 0) AS replace_total, coalesce(iso_dates, 0) AS iso_dates,
  coalesce(append_total, 0) AS append_total, coalesce(mean_prices, 0) AS mean_prices,
  coalesce(cleaned_total, 0) - coalesce(keyed_total, 0) AS repeated_keys, coalesce(keyed_total, 0) AS keyed_total
FROM cleaned_total LEFT JOIN keyed_total USING (year) LEFT JOIN replace_total USING (year)
LEFT JOIN iso_dates USING (year) LEFT JOIN append_total USING (year) LEFT JOIN mean_prices USING (year)"""
