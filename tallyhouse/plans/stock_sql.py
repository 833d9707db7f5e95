"""DuckDB reference queries for the expected results of the ``stock`` plans."""

from tallyhouse.plans.common_sql import (
    DELIVERIES_CTE,
    IS_STALE,
    SOLD_LINES_CTE,
    PRODUCT_STOCK_CTE,
)

STOCK_TOTALS = f"WITH {PRODUCT_STOCK_CTE} SELECT product_id, total_stock FROM stocked"

STOCK_STATUS = f"""
WITH {PRODUCT_STOCK_CTE}
SELECT product_id, name, total_stock,
       CASE WHEN total_stock = 0 THEN 'AGOTADO'
            WHEN total_stock <= min_stock THEN 'CRÍTICO' ELSE 'NORMAL' END AS stock_status
FROM stocked ORDER BY product_id
"""

LOW_STOCK_ALERTS = f"""
WITH {PRODUCT_STOCK_CTE}
SELECT product_id, name, total_stock, min_stock,
       concat('ALERTA: Producto: ', name, ' | Stock Actual: ', total_stock,
              ' | Mínimo Requerido: ', min_stock) AS message
FROM stocked WHERE status = 'ACTIVO' AND total_stock <= min_stock
"""

INVENTORY_VALUE = """
SELECT coalesce(sum(stock * purchase_price), 0)::DECIMAL(38, 2) AS inventory_value
FROM inventory JOIN products USING (product_id)
"""

INVENTORY_VALUE_ROLLUP = f"""
WITH valued AS (
    SELECT i.*, stock * purchase_price AS worth,
           coalesce(nullif(c.name, ''), 'SIN CATEGORIA') AS category
    FROM inventory i JOIN products USING (product_id) LEFT JOIN categories c USING (category_id))
SELECT ['BOTH', 'WAREHOUSE', 'CATEGORY', 'TOTAL'][grouping(warehouse_id, category) + 1] AS level,
       warehouse_id, category, count(*) AS stock_rows, coalesce(sum(stock), 0)::BIGINT AS units,
       coalesce(sum(worth), 0) AS stock_value,
       coalesce(sum(worth) FILTER ({IS_STALE}), 0) AS stale_value
FROM valued GROUP BY CUBE (warehouse_id, category)
"""

STALE_INVENTORY = f"""
SELECT product_id, warehouse_id, stock, updated_at::DATE AS idle_since
FROM inventory WHERE {IS_STALE}
"""

STOCK_BY_WAREHOUSE = """
SELECT product_id, warehouse_id, stock FROM inventory
WHERE warehouse_id IN (1, 2)
  AND product_id IN (SELECT product_id FROM stock_requests WHERE kind = 'TRANSFER')
ORDER BY warehouse_id, product_id
"""

STOCK_FUNCTION_RESULTS = f"""
WITH levels AS (
    SELECT product_id, coalesce(units, 0)::BIGINT AS stock_total,
           CASE WHEN p.product_id IS NULL THEN 0 ELSE min_stock END AS minimum
    FROM (SELECT product_id, sum(stock) AS units FROM inventory GROUP BY ALL)
    FULL JOIN products p USING (product_id))
SELECT product_id, stock_total,
       CASE WHEN stock_total = 0 THEN 'AGOTADO'
            WHEN stock_total <= minimum THEN 'CRÍTICO' ELSE 'NORMAL' END AS stock_status,
       ({INVENTORY_VALUE}) AS inventory_value
FROM levels
"""

REORDER_LIST = f"""
WITH {PRODUCT_STOCK_CTE}, {DELIVERIES_CTE}
SELECT product_id, total_stock, min_stock - total_stock AS shortfall,
       supplier_id, purchased_at, unit_price
FROM stocked LEFT JOIN delivered USING (product_id)
WHERE status = 'ACTIVO' AND total_stock <= min_stock
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY purchased_at DESC, line_id DESC) = 1
"""

FIFO_INVENTORY_VALUE = f"""
WITH {PRODUCT_STOCK_CTE}, {DELIVERIES_CTE},
layers AS (
    SELECT product_id, purchased_at, unit_price,
           least(quantity, total_stock + quantity - sum(quantity) OVER (
               PARTITION BY product_id ORDER BY purchased_at DESC, line_id DESC))::BIGINT AS taken
    FROM delivered JOIN stocked USING (product_id) WHERE unit_price IS NOT NULL)
SELECT s.product_id, total_stock, coalesce(sum(taken), 0)::BIGINT AS covered_units,
       coalesce(sum(taken * unit_price), 0) AS fifo_value, min(purchased_at) AS oldest_layer_at,
       (total_stock * purchase_price)::DECIMAL(38, 2) AS current_value
FROM stocked s LEFT JOIN layers l ON l.product_id = s.product_id AND taken > 0
WHERE total_stock > 0 GROUP BY ALL
"""

_DEMAND_CTE = f"""{SOLD_LINES_CTE},
demand AS (
    SELECT i.product_id, i.warehouse_id, stock, max(sold_at) AS last_sold_at,
           coalesce(sum(quantity) FILTER (
               sold_at::DATE BETWEEN '2026-04-02' AND '2026-06-30'), 0)::BIGINT AS units_sold
    FROM inventory i LEFT JOIN sold s
      ON s.product_id = i.product_id AND s.warehouse_id = i.warehouse_id AND quantity > 0
    GROUP BY ALL)"""

DAYS_OF_COVER = f"""
WITH {_DEMAND_CTE}
SELECT product_id, warehouse_id, stock, units_sold,
       CASE WHEN stock IS NOT NULL AND units_sold > 0
            THEN greatest(stock, 0) * 90 / units_sold END AS cover_days,
       last_sold_at
FROM demand
"""

REBALANCE_TRANSFERS = f"""
WITH {_DEMAND_CTE},
stretches AS (
    SELECT product_id, warehouse_id, stock > units_sold AS gives, abs(stock - units_sold) AS units,
           sum(units) OVER (
               PARTITION BY product_id, gives ORDER BY units DESC, warehouse_id) AS upto
    FROM demand WHERE stock >= 0 AND stock <> units_sold)
SELECT d.product_id, d.warehouse_id, r.warehouse_id AS to_warehouse_id,
       (least(d.upto, r.upto) - greatest(d.upto - d.units, r.upto - r.units))::BIGINT AS quantity
FROM stretches d JOIN stretches r USING (product_id)
WHERE d.gives AND NOT r.gives AND quantity > 0
"""

SUGGESTED_MIN_STOCK = f"""
WITH {SOLD_LINES_CTE},
weekly AS (
    SELECT product_id, date_trunc('week', sold_at)::DATE AS monday, sum(quantity)::BIGINT AS units
    FROM sold WHERE quantity > 0 GROUP BY ALL),
weeks AS (
    SELECT product_id, min_stock, DATE '2025-06-30' + 7 * unnest(range(52))::INT AS monday
    FROM products WHERE status = 'ACTIVO')
SELECT product_id, min_stock, count(units)::INT AS weeks_sold,
       coalesce(max(units), 0) AS peak_week,
       list_sort(list(coalesce(units, 0)))[50] AS suggested_min,
       (min_stock < suggested_min) IS NOT FALSE AS too_low
FROM weeks LEFT JOIN weekly USING (product_id, monday) GROUP BY product_id, min_stock
"""
