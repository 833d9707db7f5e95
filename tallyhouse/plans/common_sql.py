"""Common table expressions shared by the DuckDB queries."""

SOLD_LINES_CTE = """
sold AS (
    SELECT d.*, h.customer_id, h.sold_at,
           coalesce(d.subtotal, d.quantity::DECIMAL(19, 0) * d.unit_price) AS amount,
           date_trunc('month', h.sold_at)::DATE AS month_start
    FROM sale_details d JOIN sale_headers h USING (sale_id)
    WHERE h.sold_at IS NOT NULL AND h.status <> 'ANULADA')"""

CATEGORISED_SALES_CTE = f"""{SOLD_LINES_CTE},
categorised AS (
    SELECT sold.*, coalesce(nullif(c.name, ''), 'SIN CATEGORIA') AS category
    FROM sold LEFT JOIN products USING (product_id) LEFT JOIN categories c USING (category_id))"""

PRODUCT_STOCK_CTE = """
stocked AS (
    SELECT p.*,
           (SELECT coalesce(sum(stock), 0) FROM inventory i
            WHERE i.product_id = p.product_id)::BIGINT AS total_stock
    FROM products p)"""

DELIVERIES_CTE = """
delivered AS (
    SELECT l.*, p.supplier_id, p.purchased_at
    FROM purchase_lines l JOIN purchases p USING (purchase_id)
    WHERE l.quantity > 0 AND p.purchased_at IS NOT NULL)"""

UPDATED_PRODUCTS_CTE = """
winning_updates AS (
    SELECT * FROM product_updates WHERE (sale_price <= purchase_price) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1),
updated_products AS (
    SELECT * EXCLUDE (changed_at) FROM winning_updates
    UNION ALL BY NAME SELECT * FROM products ANTI JOIN winning_updates USING (product_id))"""

UPDATED_CUSTOMERS_CTE = """
newest_customers AS (
    SELECT customer_id, first_names, last_names, identification FROM customer_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1),
updated_customers AS (
    SELECT * FROM newest_customers
    UNION ALL SELECT * FROM customers ANTI JOIN newest_customers USING (customer_id))"""

IS_STALE = "updated_at < TIMESTAMP '2026-07-01 06:00:00' - INTERVAL 180 DAYS"
HAS_CANCELLATION_REQUEST = """EXISTS (
    SELECT 1 FROM stock_requests r WHERE r.kind = 'CANCEL' AND r.sale_id = s.sale_id)"""
