"""DuckDB reference queries for the ``sales`` plans, with exact baselines for the estimates."""

from tallyhouse.plans.common_sql import (
    CATEGORISED_SALES_CTE,
    DELIVERIES_CTE,
    SOLD_LINES_CTE,
    PRODUCT_STOCK_CTE,
)

SALES_ROLLUP = f"""
WITH {CATEGORISED_SALES_CTE}
SELECT category, period, count(DISTINCT sale_id) AS sale_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
FROM (SELECT *, unnest([strftime(sold_at, '%Y-%m'), strftime(sold_at, '%Y-Q') || quarter(sold_at),
                        strftime(sold_at, '%Y'), 'ALL']) AS period FROM categorised)
GROUP BY ALL
"""

SALES_GROWTH = f"""
WITH {CATEGORISED_SALES_CTE},
grid AS (
    SELECT category, unnest((
        SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM sold
    ))::DATE AS month_start
    FROM (SELECT DISTINCT category FROM categorised)),
monthly AS (
    SELECT category, month_start, coalesce(sum(amount), 0) AS revenue
    FROM grid LEFT JOIN categorised USING (category, month_start) GROUP BY ALL)
SELECT *,
       sum(revenue) OVER (
           PARTITION BY category, year(month_start) ORDER BY month_start) AS year_to_date,
       if(lag(revenue) OVER w > 0, revenue::DOUBLE / lag(revenue) OVER w, NULL) AS vs_last_month,
       if(lag(revenue, 12) OVER w > 0, revenue::DOUBLE / lag(revenue, 12) OVER w, NULL)
           AS vs_last_year
FROM monthly WINDOW w AS (PARTITION BY category ORDER BY month_start)
"""

TOP_PRODUCTS_BY_MONTH = f"""
WITH {CATEGORISED_SALES_CTE},
monthly AS (
    SELECT category, month_start, product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(amount), 0) AS revenue
    FROM categorised WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT category, month_start,
       (row_number() OVER (
           PARTITION BY category, month_start ORDER BY revenue DESC, product_id))::INT AS position,
       product_id, units, revenue
FROM monthly QUALIFY position <= 5
"""

ABC_CLASSES = f"""
WITH {SOLD_LINES_CTE}, {PRODUCT_STOCK_CTE},
earned AS (
    SELECT product_id, total_stock, coalesce(sum(amount), 0) AS revenue
    FROM stocked LEFT JOIN sold USING (product_id) GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER w AS position, sum(revenue) OVER w - revenue AS ahead,
           sum(greatest(revenue, 0)) OVER () AS whole
    FROM earned WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT product_id, total_stock, revenue, position,
       CASE WHEN revenue > 0 AND ahead * 100 < whole * 80 THEN 'A'
            WHEN revenue > 0 AND ahead * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

GROSS_MARGIN = f"""
WITH {SOLD_LINES_CTE}, {DELIVERIES_CTE},
prices AS (
    SELECT product_id, purchased_at, arg_max(unit_price, line_id) AS paid
    FROM delivered WHERE unit_price IS NOT NULL GROUP BY ALL),
costed AS (
    SELECT s.*, quantity * coalesce(paid, purchase_price) AS line_cost
    FROM sold s ASOF LEFT JOIN prices x ON x.product_id = s.product_id AND sold_at >= purchased_at
    LEFT JOIN products p ON p.product_id = s.product_id)
SELECT product_id, month_start, count(*) AS line_count, sum(amount) AS revenue,
       sum(line_cost) AS cost, sum(amount - line_cost) AS margin,
       count(*) FILTER (amount <= line_cost) AS loss_lines
FROM costed WHERE amount IS NOT NULL AND line_cost IS NOT NULL GROUP BY ALL
"""

DUPLICATE_SALES = f"""
WITH {SOLD_LINES_CTE},
contents AS (
    SELECT sale_id, invoice_no, s.customer_id, s.sold_at::DATE AS sale_day, count(*) AS line_count,
           list_sort(list([product_id, quantity, unit_price]::VARCHAR)) AS lines
    FROM sold s JOIN sale_headers USING (sale_id) WHERE s.customer_id IS NOT NULL GROUP BY ALL)
SELECT sale_id, first(sale_id) OVER twins AS first_sale_id, line_count,
       (invoice_no = first(invoice_no) OVER twins) IS TRUE AS same_invoice
FROM contents WINDOW twins AS (PARTITION BY customer_id, sale_day, lines ORDER BY sale_id)
QUALIFY sale_id > first_sale_id
"""

FREQUENT_ITEMSETS = f"""
WITH {SOLD_LINES_CTE},
contents AS (SELECT DISTINCT sale_id, product_id FROM sold WHERE product_id IS NOT NULL),
items AS (
    SELECT *, (SELECT count(DISTINCT sale_id) FROM contents) AS baskets,
           count(*) OVER (PARTITION BY product_id) AS uses
    FROM contents QUALIFY uses >= 5),
pairs AS (
    SELECT sale_id, a.baskets, [a.product_id, b.product_id] AS members,
           a.uses / a.baskets * b.uses / a.baskets AS chance
    FROM items a JOIN items b USING (sale_id) WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY members) >= 5),
triples AS (
    SELECT sale_id, c.baskets, list_append(members, product_id), chance * uses / c.baskets
    FROM pairs JOIN items c USING (sale_id) WHERE members[2] < product_id)
SELECT array_to_string(members, ',') AS product_ids, len(members)::INT AS set_size,
       count(*) AS basket_count, count(*) / baskets / chance AS lift
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples)
GROUP BY members, baskets, chance HAVING count(*) >= 5 AND count(*) * 20000 >= baskets
"""

EXACT_DISTINCT_CUSTOMERS = f"""
WITH {CATEGORISED_SALES_CTE}
SELECT category, period, count(*) AS line_count, count(DISTINCT customer_id) AS customers
FROM (SELECT *, unnest([strftime(sold_at, '%Y-%m'), strftime(sold_at, '%Y'), 'ALL']) AS period
      FROM categorised WHERE customer_id IS NOT NULL)
GROUP BY ALL
"""

SORTED_LINE_AMOUNTS = f"""
WITH {SOLD_LINES_CTE}
SELECT warehouse_id, year(sold_at) AS year, list(amount ORDER BY amount) AS amounts
FROM sold WHERE warehouse_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
"""

EXACT_PICKED_LINES = f"""
WITH {SOLD_LINES_CTE}
SELECT warehouse_id, product_id, sum(count(*)) OVER (PARTITION BY warehouse_id) AS warehouse_lines,
       count(*) AS lines
FROM sold WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY warehouse_id, product_id
"""
