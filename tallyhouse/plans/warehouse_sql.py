"""DuckDB SQL equivalents of the plans in ``warehouse``.

CTEs suffixed _1 or _2 hold the warehouse state after the first or second load.
"""

from tallyhouse.plans.common_sql import (
    HAS_CANCELLATION_REQUEST,
    SOLD_LINES_CTE,
    UPDATED_CUSTOMERS_CTE,
    UPDATED_PRODUCTS_CTE,
)
from tallyhouse.plans.movements_sql import build_ledger_cte

_IS_BEFORE_CUTOFF = "recorded_at < TIMESTAMP '2026-01-01'"
_FACT_VALUE_COLUMNS = "sale_date, product_id, customer_id, quantity, amount"
_FACT_ORDER = "date_trunc('month', sale_date), line_id"


def _month_name_sql(date_column: str) -> str:
    return f"""rpad(['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO', 'AGOSTO',
        'SEPTIEMBRE', 'OCTUBRE', 'NOVIEMBRE', 'DICIEMBRE'][month({date_column})], 10, ' ')"""


def _product_candidates_sql(source: str) -> str:
    return f"""
    SELECT product_id, p.name AS product_name,
           coalesce(nullif(c.name, ''), 'SIN CATEGORIA') AS category, sale_price AS current_price,
           (length(p.name) BETWEEN 1 AND 100 AND length(category) <= 50
            AND sale_price IS NOT NULL) IS TRUE AS fits
    FROM {source} p LEFT JOIN categories c USING (category_id) WHERE status = 'ACTIVO'"""


def _customer_candidates_sql(source: str) -> str:
    return f"""
    SELECT customer_id, trim(concat(first_names, ' ', last_names), ' ') AS full_name,
           identification,
           (length(full_name) BETWEEN 1 AND 100
            AND length(identification) BETWEEN 1 AND 20) IS TRUE AS fits
    FROM {source}"""


def _dimension(
    name: str, natural_key: str, first_load_sql: str, second_load_sql: str
) -> str:
    """Build the CTEs for a dimension's state after each of the two loads.

    Surrogate keys for new rows continue from the highest existing key.
    """
    return f"""
offered_{name}_1 AS ({first_load_sql}),
offered_{name}_2 AS ({second_load_sql}),
{name}_1 AS (
    SELECT *, row_number() OVER (ORDER BY {natural_key}) AS surrogate, 1 AS added_in
    FROM offered_{name}_1 WHERE fits),
{name}_2 AS (
    SELECT n.*,
           coalesce(o.surrogate, row_number() OVER (PARTITION BY o.added_in ORDER BY {natural_key})
               + (SELECT coalesce(max(surrogate), 0) FROM {name}_1)) AS surrogate,
           coalesce(o.added_in, 2) AS added_in
    FROM offered_{name}_2 n LEFT JOIN {name}_1 o USING ({natural_key}) WHERE n.fits
    UNION ALL
    SELECT * FROM {name}_1
    WHERE {natural_key} NOT IN (SELECT {natural_key} FROM offered_{name}_2 WHERE fits))"""


def _fact_candidates_sql(load_number: int) -> str:
    return f"""
    SELECT line_id, sale_id, sold.sold_at::DATE AS sale_date, product_id, sold.customer_id,
           quantity, try_cast(amount AS DECIMAL(12, 2)) AS amount, ({_IS_BEFORE_CUTOFF}) IS TRUE AS early,
           (abs(quantity) < 10000000000 AND abs(sold.amount) < 10000000000) IS TRUE AS fits
    FROM sold JOIN sale_headers USING (sale_id)
    WHERE product_id IN (SELECT product_id FROM products_{load_number})
      AND sold.customer_id IN (SELECT customer_id FROM customers_{load_number})"""


def _monthly_summary_sql(facts: str, products: str) -> str:
    return f"""
    SELECT product_name, category, year(sale_date)::INT AS year,
           {_month_name_sql("sale_date")} AS month_name, sum(quantity)::BIGINT AS total_units,
           sum(amount)::DECIMAL(22, 2) AS total_revenue
    FROM {facts} JOIN {products} USING (product_id) GROUP BY ALL"""


_DAYS = """
    SELECT DISTINCT sold_at::DATE AS date, true AS fits
    FROM sale_headers WHERE sold_at IS NOT NULL"""
_PRODUCTS = map(_product_candidates_sql, ("products", "updated_products"))
_CUSTOMERS = map(_customer_candidates_sql, ("customers", "updated_customers"))

STAGED_LOADS_CTE = f"""{SOLD_LINES_CTE}, {UPDATED_PRODUCTS_CTE}, {UPDATED_CUSTOMERS_CTE},
{_dimension("days", "date", f"{_DAYS} AND {_IS_BEFORE_CUTOFF}", _DAYS)},
{_dimension("products", "product_id", *_PRODUCTS)},
{_dimension("customers", "customer_id", *_CUSTOMERS)},
candidates AS ({_fact_candidates_sql(1)}),
all_facts AS (SELECT * FROM candidates WHERE fits),
full_summary AS ({_monthly_summary_sql("all_facts", "products_1")}),
facts_1 AS (SELECT * FROM all_facts WHERE early),
facts_2 AS (
    SELECT * FROM facts_1
    UNION ALL SELECT * FROM ({_fact_candidates_sql(2)}) ANTI JOIN facts_1 USING ({_FACT_VALUE_COLUMNS}) WHERE fits),
summary_1 AS ({_monthly_summary_sql("facts_1", "products_1")}),
summary_2 AS ({_monthly_summary_sql("facts_2", "products_2")}),
by_value AS (
    SELECT *, 1 AS added_in FROM facts_1
    UNION ALL SELECT *, 2 FROM all_facts ANTI JOIN facts_1 USING ({_FACT_VALUE_COLUMNS})),
by_line AS (
    SELECT *, if(early, 1, 2) AS added_in FROM all_facts s WHERE NOT {HAS_CANCELLATION_REQUEST})"""

LOAD_COUNTS = f"""
WITH {STAGED_LOADS_CTE}
SELECT 'fact_sales' AS target, count(*) FILTER (fits) AS rows_loaded,
       count(*) FILTER (NOT fits) AS rows_rejected,
       coalesce(sum(quantity) FILTER (fits), 0)::BIGINT AS units,
       coalesce(sum(amount) FILTER (fits), 0) AS revenue
FROM candidates
UNION ALL
SELECT 'monthly_sales', count(*), 0, coalesce(sum(total_units), 0)::BIGINT,
       coalesce(sum(total_revenue), 0)
FROM full_summary
UNION ALL SELECT 'dim_date', count(*), 0, NULL, NULL FROM days_2
UNION ALL
SELECT 'dim_product', count(*) FILTER (fits), count(*) FILTER (NOT fits), NULL, NULL
FROM offered_products_1
UNION ALL
SELECT 'dim_customer', count(*) FILTER (fits), count(*) FILTER (NOT fits), NULL, NULL
FROM offered_customers_1
"""

MONTHLY_SALES_SUMMARY = f"WITH {STAGED_LOADS_CTE} SELECT * FROM full_summary"

MONTHLY_SALES_REPORT = f"""
WITH {STAGED_LOADS_CTE}
SELECT row_number() OVER (
           ORDER BY year, month_name, total_revenue DESC, product_name, category) AS position, *
FROM full_summary ORDER BY position
"""

SALES_DETAIL = f"""
WITH {STAGED_LOADS_CTE}
SELECT sale_date, product_name, category, full_name, quantity, amount
FROM all_facts JOIN products_1 USING (product_id) JOIN customers_1 USING (customer_id)
ORDER BY sale_date, line_id
"""

FACT_LISTING = f"""
WITH {STAGED_LOADS_CTE}
SELECT row_number() OVER (ORDER BY {_FACT_ORDER}) AS fact_key, date_key, p.surrogate AS product_key,
       c.surrogate AS customer_key, quantity, amount, sale_id, line_id, 1 AS added_in,
       fact_key AS position
FROM all_facts JOIN products_1 p USING (product_id) JOIN customers_1 c USING (customer_id)
JOIN (SELECT date, row_number() OVER (ORDER BY date) AS date_key FROM days_2) ON date = sale_date
ORDER BY position
"""

SUMMARY_AFTER_POSTING = f"""{build_ledger_cte()}, {STAGED_LOADS_CTE},
posted_facts AS (
    SELECT sale_date, product_id, quantity, amount FROM by_line
    UNION ALL
    SELECT ts::DATE, product_id, quantity, quantity * unit_price FROM ledger
    WHERE kind = 'SALE' AND verdict = 'OK' AND customer_id IN (SELECT customer_id FROM customers_1)
      AND quantity < 10000000000 AND abs(quantity * unit_price) < 10000000000)
{_monthly_summary_sql("posted_facts", "products_1")}
"""

INCREMENTAL_LOAD_COUNTS = f"""
WITH {STAGED_LOADS_CTE},
sizes(target, earlier, later, merged) AS (VALUES
    ('dim_date', (SELECT count(*) FROM days_1), (SELECT count(*) FROM days_2), NULL),
    ('dim_product', (SELECT count(*) FROM products_1), (SELECT count(*) FROM products_2),
     (SELECT count(*) FROM offered_products_2 WHERE fits)),
    ('dim_customer', (SELECT count(*) FROM customers_1), (SELECT count(*) FROM customers_2),
     (SELECT count(*) FROM offered_customers_2 WHERE fits)),
    ('fact_sales', (SELECT count(*) FROM facts_1), (SELECT count(*) FROM facts_2), NULL))
SELECT 1 AS run, target, earlier AS rows_written, earlier AS rows_stored FROM sizes
UNION ALL SELECT 2, target, coalesce(merged, later - earlier), later FROM sizes
UNION ALL SELECT 3, target, coalesce(merged, 0), later FROM sizes
"""

ROWS_VISIBLE_PER_ATTEMPT = f"""
WITH {STAGED_LOADS_CTE},
sizes(target, earlier, later) AS (VALUES
    ('dim_date', (SELECT count(*) FROM days_1), (SELECT count(*) FROM days_2)),
    ('dim_product', (SELECT count(*) FROM products_1), (SELECT count(*) FROM products_2)),
    ('dim_customer', (SELECT count(*) FROM customers_1), (SELECT count(*) FROM customers_2)),
    ('fact_sales', (SELECT count(*) FROM facts_1), (SELECT count(*) FROM facts_2)),
    ('monthly_sales', (SELECT count(*) FROM summary_1), (SELECT count(*) FROM summary_2)))
SELECT 1 AS attempt, target, 'OK' AS outcome, earlier AS rows_visible FROM sizes
UNION ALL SELECT 2, target, 'FAILED', earlier FROM sizes
UNION ALL SELECT 3, target, 'OK', later FROM sizes
"""

SUMMARY_AROUND_REFRESH = f"""
WITH {STAGED_LOADS_CTE}
SELECT product_name, category, year, month_name, stale.total_units AS stale_units,
       stale.total_revenue AS stale_revenue, fresh.total_units, fresh.total_revenue
FROM summary_1 stale FULL JOIN summary_2 fresh USING (product_name, category, year, month_name)
"""

DATE_DIMENSION = f"""
WITH {STAGED_LOADS_CTE}
SELECT surrogate AS date_key, date, year(date)::INT AS year, quarter(date)::INT AS quarter,
       month(date)::INT AS month, {_month_name_sql("date")} AS month_name, day(date)::INT AS day,
       added_in
FROM days_2
"""

PRODUCT_DIMENSION = f"""
WITH {STAGED_LOADS_CTE}
SELECT surrogate AS product_key, product_id, product_name, category, current_price, added_in
FROM products_2
"""

CUSTOMER_DIMENSION = f"""
WITH {STAGED_LOADS_CTE}
SELECT surrogate AS customer_key, customer_id, full_name, identification, added_in FROM customers_2
"""

FACTS_BY_VALUE = f"""
WITH {STAGED_LOADS_CTE}
SELECT row_number() OVER (ORDER BY added_in, {_FACT_ORDER}) AS fact_key, {_FACT_VALUE_COLUMNS}, added_in
FROM by_value
"""

FACTS_BY_LINE = f"WITH {STAGED_LOADS_CTE} SELECT line_id, {_FACT_VALUE_COLUMNS}, added_in FROM by_line"

FACT_DIFFERENCES = f"""
WITH {STAGED_LOADS_CTE}
SELECT {_FACT_VALUE_COLUMNS}, coalesce(kept, 0) AS stored_count, coalesce(due, 0) AS source_count,
       if(stored_count < source_count, 'MISSING', 'SURPLUS') AS problem
FROM (SELECT {_FACT_VALUE_COLUMNS}, count(*) AS kept FROM by_value GROUP BY ALL)
FULL JOIN (SELECT {_FACT_VALUE_COLUMNS}, count(*) AS due FROM by_line GROUP BY ALL) USING ({_FACT_VALUE_COLUMNS})
WHERE stored_count <> source_count
"""

DIMENSION_LISTING = f"""
WITH {STAGED_LOADS_CTE}
SELECT 'dim_date' AS dimension, row_number() OVER (ORDER BY date) AS position,
       row_number() OVER (ORDER BY date) AS surrogate_key, date::VARCHAR AS source_key,
       {_month_name_sql("date")} AS name, year(date)::INT AS year, quarter(date)::INT AS quarter,
       month(date)::INT AS month, day(date)::INT AS day
FROM days_2
UNION ALL BY NAME
SELECT 'dim_product' AS dimension, surrogate AS position, surrogate AS surrogate_key,
       product_id::VARCHAR AS source_key, product_name AS name, category, current_price
FROM products_1
UNION ALL BY NAME
SELECT 'dim_customer' AS dimension, surrogate AS position, surrogate AS surrogate_key,
       customer_id::VARCHAR AS source_key, full_name AS name, identification
FROM customers_1
ORDER BY dimension, position
"""
