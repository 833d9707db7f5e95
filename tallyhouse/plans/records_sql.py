"""DuckDB reference queries for the expected results of the ``records`` plans."""

from tallyhouse.plans.common_sql import (
    HAS_CANCELLATION_REQUEST,
    UPDATED_CUSTOMERS_CTE,
    UPDATED_PRODUCTS_CTE,
)
from tallyhouse.sources.schemas import OPERATIONAL_SCHEMAS

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
               count(*) - count({field.name}) AS null_count FROM {table}"""
    for table, schema in OPERATIONAL_SCHEMAS.items()
    for field in schema
)


def _rule_violations_sql(rule: str, qualified_column: str, condition: str) -> str:
    table, column = qualified_column.split(".")
    return f"""SELECT '{rule}' AS rule, '{table}' AS table_name, '{column}' AS column_name, row_id
        FROM (SELECT #1 AS row_id, {column} AS v, count(*) OVER (PARTITION BY {column}) AS uses
              FROM {table}) WHERE {condition}"""


def _orphan_rows_sql(foreign_key: str, parent_table: str) -> str:
    return _rule_violations_sql(
        "ORPHAN",
        foreign_key,
        f"v IS NOT NULL AND v NOT IN (SELECT #1 FROM {parent_table})",
    )


VIOLATIONS = "\nUNION ALL\n".join(
    [
        _rule_violations_sql("NOT_NULL", "products.name", "v IS NULL OR v = ''"),
        _rule_violations_sql("NOT_NULL", "products.sale_price", "v IS NULL"),
        _rule_violations_sql(
            "NOT_NULL", "customers.identification", "v IS NULL OR v = ''"
        ),
        _rule_violations_sql("NOT_NULL", "sale_headers.customer_id", "v IS NULL"),
        _rule_violations_sql("NOT_NULL", "sale_headers.sold_at", "v IS NULL"),
        _rule_violations_sql("NOT_NULL", "sale_details.product_id", "v IS NULL"),
        _rule_violations_sql("NOT_NULL", "sale_details.quantity", "v IS NULL"),
        _rule_violations_sql(
            "UNIQUE", "customers.identification", "v <> '' AND uses > 1"
        ),
        _rule_violations_sql(
            "UNIQUE", "sale_headers.invoice_no", "v <> '' AND uses > 1"
        ),
        _orphan_rows_sql("products.category_id", "categories"),
        _orphan_rows_sql("sale_headers.customer_id", "customers"),
        _orphan_rows_sql("sale_details.sale_id", "sale_headers"),
        _orphan_rows_sql("sale_details.product_id", "products"),
        _orphan_rows_sql("purchase_lines.purchase_id", "purchases"),
        _orphan_rows_sql("purchase_lines.product_id", "products"),
        _rule_violations_sql("LENGTH", "products.name", "length(v) > 100"),
        _rule_violations_sql("LENGTH", "categories.name", "length(v) > 50"),
        _rule_violations_sql("LENGTH", "customers.identification", "length(v) > 20"),
        _rule_violations_sql(
            "PRECISION", "sale_details.quantity", "abs(v) > 9999999999"
        ),
    ]
)

ARCHIVE_STEPS = f"""
WITH sales AS (
    SELECT *, (recorded_at < TIMESTAMP '2026-01-01') IS TRUE AS early,
           {HAS_CANCELLATION_REQUEST} AS named
    FROM sale_headers s)
SELECT 1 AS step, 'CREATE' AS mode, count(*) AS rows_written, count(*) AS rows_stored,
       count(*) FILTER (status = 'ANULADA') AS cancelled, coalesce(sum(total), 0) AS total_amount
FROM sales WHERE early
UNION ALL
SELECT 2, 'APPEND', count(*) FILTER (NOT early), count(*), count(*) FILTER (status = 'ANULADA'),
       coalesce(sum(total), 0)
FROM sales
UNION ALL
SELECT 3, 'REPLACE', count(*), count(*), count(*) FILTER (status = 'ANULADA' OR named),
       coalesce(sum(total), 0)
FROM sales
"""

NEW_SALE_IDS = """
SELECT seq, ts, (SELECT coalesce(max(sale_id), 0) FROM sale_headers)
                + row_number() OVER (ORDER BY ts, seq) AS new_sale_id
FROM (SELECT DISTINCT seq, ts FROM stock_requests WHERE kind = 'SALE')
"""

MERGED_PRODUCTS = f"""
WITH {UPDATED_PRODUCTS_CTE}
SELECT * EXCLUDE (update_id),
       CASE WHEN update_id IS NULL THEN 'KEPT'
            WHEN product_id IN (SELECT product_id FROM products) THEN 'UPDATED'
            ELSE 'INSERTED' END AS action
FROM updated_products
"""

MERGED_CUSTOMERS = f"""
WITH {UPDATED_CUSTOMERS_CTE}
SELECT *, CASE WHEN customer_id NOT IN (SELECT customer_id FROM customer_updates) THEN 'KEPT'
               WHEN customer_id IN (SELECT customer_id FROM customers) THEN 'UPDATED'
               ELSE 'INSERTED' END AS action
FROM updated_customers
"""

IDENTITY_GROUPS = """
WITH RECURSIVE
holders AS (
    SELECT DISTINCT customer_id,
           if(regexp_matches(identification, '[0-9]'),
              upper(regexp_replace(identification, '[^A-Za-z0-9]', '', 'g')), NULL) AS number
    FROM (SELECT * FROM customers UNION ALL BY NAME SELECT * FROM customer_updates)),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM holders
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN holders a ON a.customer_id = r.other JOIN holders b USING (number))
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""

RECOMPUTED_PURCHASE_TOTALS = """
SELECT purchase_id, bool_or(changed_at >= TIMESTAMP '2026-06-01') IS TRUE AS touched,
       p.total AS old_total, if(touched, coalesce(sum(subtotal), 0), p.total) AS total
FROM purchases p LEFT JOIN purchase_lines USING (purchase_id) GROUP BY purchase_id, p.total
"""

PURCHASES_BY_INVOICE = """
SELECT line_id, purchase_id, invoice_no, total, quantity, unit_price, subtotal
FROM purchases JOIN purchase_lines USING (purchase_id)
WHERE invoice_no IN (SELECT invoice_no FROM stock_requests WHERE kind = 'PURCHASE')
"""

SALES_BY_INVOICE = """
SELECT sale_id, customer_id, employee_id, invoice_no, total, status FROM sale_headers
WHERE invoice_no IN (SELECT invoice_no FROM stock_requests WHERE kind = 'CANCEL')
"""

SALE_LINES_BY_INVOICE = (
    f"SELECT * FROM sale_details SEMI JOIN ({SALES_BY_INVOICE}) USING (sale_id)"
)

PURCHASE_HISTORY = """
SELECT 'purchases' AS table_name, row_number() OVER (ORDER BY purchase_id DESC) AS position,
       purchase_id AS row_id, purchase_id, total AS amount
FROM purchases
UNION ALL
SELECT 'purchase_lines', row_number() OVER (ORDER BY line_id DESC), line_id, purchase_id, subtotal
FROM purchase_lines
ORDER BY table_name DESC, position
"""

SUPPLIER_SPEND = """
WITH taken AS (
    SELECT supplier_id, date_trunc('quarter', purchased_at)::DATE AS quarter_start, purchase_id,
           product_id, quantity::DECIMAL(19, 0) AS units, unit_price, subtotal,
           min(unit_price) OVER (PARTITION BY product_id, quarter_start) AS best
    FROM purchase_lines JOIN purchases USING (purchase_id)
    WHERE product_id IS NOT NULL AND quantity > 0 AND unit_price > 0
      AND supplier_id IS NOT NULL AND purchased_at IS NOT NULL)
SELECT supplier_id, quarter_start, count(DISTINCT purchase_id) AS purchase_count,
       count(DISTINCT product_id) AS product_count,
       sum(coalesce(subtotal, units * unit_price)) AS spend,
       sum(units * (unit_price - best)) AS above_best
FROM taken GROUP BY ALL
"""
