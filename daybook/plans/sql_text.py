"""Reference SQL building blocks (DuckDB dialect) for checking the jobs.

The cleaning rules are spelled out once here as SQL text, so each query's
reference statement states independently what the Spark job must return.
They run over views named after the delivered-line tables.
"""

from __future__ import annotations

# Unicode White_Space characters (RE2 has no class for the property).
_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def trim(x: str) -> str:
    """SQL: text with Unicode white space stripped from both ends."""
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def missing(x: str) -> str:
    """SQL: true when trimmed text is null or a missing token."""
    return (f"({x} IS NULL OR upper({trim(x)}) IN "
            "('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE', '-'))")


def day_first(x: str) -> str:
    """SQL: ``d/M/yyyy`` text as a date, else null."""
    t = trim(x)
    return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN try_strptime({t}, '%d/%m/%Y')::DATE END")


def month_first(x: str) -> str:
    """SQL: ``M/d/yyyy`` text as a date, else null."""
    t = trim(x)
    return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN try_strptime({t}, '%m/%d/%Y')::DATE END")


def iso(x: str) -> str:
    """SQL: ``yyyy-MM-dd`` text as a date, else null."""
    t = trim(x)
    return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN try_cast({t} AS DATE) END")


def day_first_or_iso(x: str) -> str:
    return f"coalesce({day_first(x)}, {iso(x)})"


DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def is_decimal(x: str) -> str:
    return f"coalesce(regexp_matches({trim(x)}, '{DECIMAL_RE}'), false)"


def measure(x: str) -> str:
    """SQL: decimal text truncated toward zero; 0 for anything else."""
    return (f"coalesce(CASE WHEN {is_decimal(x)} THEN "
            f"try_cast(trunc(try_cast({trim(x)} AS DOUBLE)) AS BIGINT) END, 0)")


def label(x: str) -> str:
    """SQL: trimmed, upper-cased label; UNKNOWN when missing."""
    return f"CASE WHEN {missing(x)} THEN 'UNKNOWN' ELSE upper({trim(x)}) END"


def nan_null(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


LOAD_ORDER = "received_at, source_file, line_no"

INCIDENT_CLEAN_CTE = f"""
incident_clean_rows AS (
  SELECT source_file, line_no, received_at,
         {day_first_or_iso('date_text')} AS incident_date,
         system,
         {label('incident_type')} AS incident_type,
         {measure('count_text')} AS count
  FROM incident_log
  WHERE {day_first_or_iso('date_text')} IS NOT NULL
)"""

INCIDENT_STORED_CTE = INCIDENT_CLEAN_CTE + f""",
incident_firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_date, system, incident_type
                                 ORDER BY {LOAD_ORDER}) AS rn
    FROM incident_clean_rows WHERE system IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT *, 1 AS rn FROM incident_clean_rows WHERE system IS NULL
),
incident_stored AS (
  SELECT CAST(row_number() OVER (ORDER BY {LOAD_ORDER}) AS BIGINT) AS id,
         incident_date, system, incident_type, count, source_file, line_no, received_at
  FROM incident_firsts
)"""

DELAY_CLEAN_CTE = f"""
delay_clean_rows AS (
  SELECT source_file, line_no, received_at,
         {day_first_or_iso('date_text')} AS delay_date,
         coalesce(corridor, 'UNKNOWN') AS corridor,
         {label('delay_type')} AS delay_type,
         {measure('minutes_text')} AS minutes
  FROM delay_log
)"""

DELAY_STORED_CTE = DELAY_CLEAN_CTE + f""",
delay_stored AS (
  SELECT delay_date, corridor, delay_type, minutes FROM (
    SELECT *, row_number() OVER (PARTITION BY delay_date, corridor, delay_type
                                 ORDER BY {LOAD_ORDER}) AS rn
    FROM delay_clean_rows) WHERE rn = 1
)"""

SALES_PRICE_MEAN_CTE = f"""
sales_price_stats AS (
  SELECT avg({nan_null('price')}) AS mean_price, count({nan_null('price')}) AS n_priced
  FROM sales_log
)"""

SALES_KEYED_CLEAN_CTE = SALES_PRICE_MEAN_CTE + f""",
sales_keyed_rows AS (
  SELECT source_file, line_no, received_at,
         {day_first_or_iso('date_text')} AS sale_date,
         coalesce(product, 'Unknown') AS product,
         coalesce({nan_null('quantity')}, 0.0) AS quantity,
         coalesce({nan_null('price')}, (SELECT mean_price FROM sales_price_stats)) AS price,
         {nan_null('total')} AS delivered_total
  FROM sales_log
),
sales_keyed_clean AS (
  SELECT source_file, line_no, received_at, sale_date, product, quantity, price,
         quantity * price AS total, delivered_total
  FROM sales_keyed_rows
)"""

SALES_KEYED_STORED_CTE = SALES_KEYED_CLEAN_CTE + f""",
sales_keyed_stored AS (
  SELECT sale_date, product, CAST(trunc(quantity) AS BIGINT) AS quantity, price, total FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_date, product ORDER BY {LOAD_ORDER}) AS rn
    FROM sales_keyed_clean) WHERE rn = 1
)"""


def sales_fixed_cte(strict_day_first: bool) -> str:
    """Sales lines with fixed defaults (price 0), as the replace and append loads clean them."""
    date = day_first("date_text") if strict_day_first else day_first_or_iso("date_text")
    name = "sales_replace_clean" if strict_day_first else "sales_append_clean"
    where = "WHERE sale_date IS NOT NULL" if strict_day_first else ""
    return f"""
{name} AS (
  SELECT sale_date, product, quantity, price, quantity * price AS total, source_file, line_no
  FROM (
    SELECT {date} AS sale_date,
           coalesce(product, 'Unknown') AS product,
           coalesce({nan_null('quantity')}, 0.0) AS quantity,
           coalesce({nan_null('price')}, 0.0) AS price,
           source_file, line_no
    FROM sales_log) {where}
)"""
