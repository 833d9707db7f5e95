"""DuckDB reference queries for the expected results of the ``streams`` plans."""

from tallyhouse.plans.common_sql import UPDATED_PRODUCTS_CTE
from tallyhouse.plans.events_sql import EVENTS_CTE
from tallyhouse.plans.movements_sql import LEDGER_ROWS, build_ledger_cte

_ARRIVAL_ORDER_LEDGER_CTE = build_ledger_cte(order="seq, line_id")

LIVE_LEDGER = f"{_ARRIVAL_ORDER_LEDGER_CTE} {LEDGER_ROWS}"

MIN_STOCK_CROSSINGS = f"""{_ARRIVAL_ORDER_LEDGER_CTE},
totals AS (
    SELECT seq, product_id, ts,
           first(coalesce(list_sum(map_values(was)), 0) ORDER BY n) AS total_before,
           last(coalesce(list_sum(map_values(now)), 0) ORDER BY n)::BIGINT AS total_stock
    FROM ledger WHERE usable GROUP BY ALL)
SELECT seq, product_id, ts, total_stock, min_stock FROM totals JOIN products USING (product_id)
WHERE status = 'ACTIVO' AND total_before > min_stock AND total_stock <= min_stock
"""

REQUEST_VOLUME = """
SELECT warehouse_id, kind, date_trunc('hour', ts) AS hour_start, count(*) AS request_count,
       sum(quantity)::BIGINT AS units
FROM (SELECT DISTINCT * FROM stock_requests)
WHERE kind IN ('PURCHASE', 'SALE', 'TRANSFER') AND warehouse_id IS NOT NULL AND quantity > 0
GROUP BY ALL
"""

PURCHASE_TOTALS = """
SELECT purchase_id, count(*) AS line_count, coalesce(sum(subtotal), 0) AS total
FROM purchase_lines SEMI JOIN purchases USING (purchase_id) GROUP BY ALL
"""

CURRENT_PRODUCTS = f"""
WITH {UPDATED_PRODUCTS_CTE} SELECT * EXCLUDE (update_id), update_id FROM updated_products
"""

ALERT_RESTOCKS = f"""
WITH {EVENTS_CTE}
SELECT a.log_id, a.product_id, a.event_time AS alert_time, r.log_id AS restock_log_id,
       r.event_time AS restock_time
FROM logged a LEFT JOIN updates r
  ON r.product_id = a.product_id AND r.quantity_after > r.quantity_before
 AND r.event_time > a.event_time AND r.event_time <= a.event_time + INTERVAL 168 HOURS
WHERE a.event_type = 'ALERTA_STOCK_BAJO' AND a.event_time IS NOT NULL AND a.product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.log_id ORDER BY r.event_time, r.log_id) = 1
"""
