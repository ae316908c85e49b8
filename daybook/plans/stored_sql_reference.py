"""Reference SQL (DuckDB) for the stored-table question, over the delivered-line views."""

from daybook.plans.sql_text import (DELAY_STORED_CTE, INCIDENT_STORED_CTE,
                                    SALES_KEYED_STORED_CTE)

STORED_TABLE_SQL_SQL = f"""WITH {INCIDENT_STORED_CTE}, {DELAY_STORED_CTE}, {SALES_KEYED_STORED_CTE}
SELECT 'incidents' AS table_name, CAST(year(incident_date) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(count) AS BIGINT) AS total
FROM incident_stored GROUP BY 2
UNION ALL
SELECT 'delays', CAST(year(delay_date) AS INTEGER), CAST(count(*) AS BIGINT),
       CAST(sum(minutes) AS BIGINT)
FROM delay_stored GROUP BY 2
UNION ALL
SELECT 'sales', CAST(year(sale_date) AS INTEGER), CAST(count(*) AS BIGINT),
       CAST(sum(quantity) AS BIGINT)
FROM sales_keyed_stored GROUP BY 2"""
