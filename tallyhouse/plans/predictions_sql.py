"""DuckDB reference queries for the exactly reproducible parts of the plans in ``predictions``."""

from tallyhouse.plans.common_sql import SOLD_LINES_CTE

PRICE_ELASTICITY = f"""
WITH {SOLD_LINES_CTE},
centred AS (
    SELECT category_id, product_id, min(unit_price) OVER w < max(unit_price) OVER w AS varied,
           ln(unit_price) - avg(ln(unit_price)) OVER w AS x,
           ln(quantity) - avg(ln(quantity)) OVER w AS y
    FROM sold JOIN products USING (product_id)
    WHERE quantity > 0 AND unit_price > 0 AND category_id IS NOT NULL
    WINDOW w AS (PARTITION BY product_id))
SELECT category_id, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       if(bool_or(varied), sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred GROUP BY category_id
"""

CUSTOMER_RFM = """
SELECT customer_id, (DATE '2026-07-01' - max(sold_at)::DATE)::INT AS recency_days,
       count(*) AS sale_count, coalesce(sum(total), 0) AS spend
FROM sale_headers
WHERE sold_at < TIMESTAMP '2026-07-01' AND customer_id IS NOT NULL AND status <> 'ANULADA'
GROUP BY customer_id
"""

WEEKLY_DEMAND = f"""
WITH {SOLD_LINES_CTE}
SELECT product_id, date_trunc('week', sold_at)::DATE AS week_start, sum(quantity)::BIGINT AS units
FROM sold WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY ALL
"""
