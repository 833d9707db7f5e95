"""DuckDB reference queries for the plans in ``movements``."""


def build_ledger_cte(
    request_filter: str = "true", order: str = "ts, seq, line_id"
) -> str:
    """Build a recursive WITH clause that replays each product's movements into a ``ledger`` CTE.

    ``was`` and ``now`` map each warehouse to its stock of the product before and after a movement.
    """
    insufficient_stock = """kind IN ('SALE', 'TRANSFER')
        AND (NOT map_contains(was, warehouse_id) OR was[warehouse_id] < quantity)"""
    missing_row = "kind IN ('ADJUST', 'CANCEL') AND NOT map_contains(was, warehouse_id)"
    return f"""
WITH RECURSIVE
requests AS (SELECT DISTINCT * FROM stock_requests WHERE {request_filter}),
movements AS (
    SELECT *, coalesce(
               kind IN ('PURCHASE', 'SALE', 'TRANSFER', 'ADJUST', 'CANCEL')
               AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
               AND (kind <> 'TRANSFER' OR to_warehouse_id IS NOT NULL)
               AND quantity >= if(kind = 'ADJUST', 0, 1), false) AS usable
    FROM (SELECT *, 0::BIGINT AS line_id FROM requests WHERE kind IS DISTINCT FROM 'CANCEL'
          UNION ALL BY NAME
          SELECT seq, ts, kind, d.line_id, d.product_id, d.warehouse_id, d.quantity
          FROM requests JOIN sale_details d USING (sale_id) WHERE kind = 'CANCEL')),
steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {order}) AS n
    FROM movements WHERE usable),
states(product_id, done, was) AS (
    SELECT product_id, 0::BIGINT, coalesce(opening, MAP {{}})
    FROM (SELECT DISTINCT product_id FROM steps)
    LEFT JOIN (SELECT product_id, map_from_entries(list((warehouse_id, stock))) AS opening
               FROM inventory GROUP BY ALL) USING (product_id)
    UNION ALL
    SELECT s.product_id, n, CASE
        WHEN ({insufficient_stock}) OR ({missing_row}) OR (kind = 'TRANSFER' AND warehouse_id = to_warehouse_id)
            THEN was
        WHEN kind = 'TRANSFER' THEN map_concat(was, MAP {{
            warehouse_id: was[warehouse_id] - quantity,
            to_warehouse_id:
                if(map_contains(was, to_warehouse_id), was[to_warehouse_id], 0) + quantity}})
        ELSE map_concat(was, MAP {{warehouse_id: CASE
            WHEN kind = 'ADJUST' OR NOT map_contains(was, warehouse_id) THEN quantity
            WHEN kind = 'SALE' THEN was[warehouse_id] - quantity
            ELSE was[warehouse_id] + quantity END}}) END
    FROM states s JOIN steps m ON m.product_id = s.product_id AND n = done + 1),
ledger AS MATERIALIZED (
    SELECT *, was[warehouse_id] AS stock_before, now[warehouse_id] AS stock_after,
           CASE WHEN {insufficient_stock} THEN 'SHORT' WHEN {missing_row} THEN 'NO_ROW' ELSE 'OK' END AS verdict
    FROM (SELECT m.*, b.was, a.was AS now FROM steps m
          JOIN states b ON b.product_id = m.product_id AND b.done = n - 1
          JOIN states a ON a.product_id = m.product_id AND a.done = n)
    UNION ALL BY NAME SELECT *, 'INVALID' AS verdict FROM movements WHERE NOT usable)"""


LEDGER_ROWS = """
SELECT seq, line_id, product_id, warehouse_id, verdict, stock_before, stock_after FROM ledger"""

_STOCK_CHANGES_CTE = """
touches AS (
    SELECT product_id, place AS warehouse_id, n, ts, seq, kind,
           was[place] AS old_stock, now[place] AS new_stock
    FROM (SELECT *, unnest(list_distinct(
              [warehouse_id, if(kind = 'TRANSFER', to_warehouse_id, NULL)])) AS place
          FROM ledger WHERE verdict = 'OK')),
closing AS (
    SELECT product_id, warehouse_id, if(moves IS NULL, stock, last_stock) AS stock,
           coalesce(moved_at, updated_at) AS updated_at
    FROM inventory FULL JOIN (
        SELECT product_id, warehouse_id, count(*) AS moves,
               last(new_stock ORDER BY n) AS last_stock,
               max(ts) FILTER (kind <> 'ADJUST') AS moved_at
        FROM touches GROUP BY ALL) USING (product_id, warehouse_id))"""

_DOCUMENT_NUMBER = (
    "if(verdict = 'OK', row_number() OVER (PARTITION BY verdict ORDER BY seq), NULL)"
)

LEDGER = f"{build_ledger_cte()} {LEDGER_ROWS}"

AUDIT_TRAIL = f"""{build_ledger_cte()},
changes AS (
    SELECT ts, seq, if(kind = 'CANCEL', line_id, 1) AS leg, product_id, warehouse_id, stock_before,
           if(kind = 'TRANSFER', stock_before - quantity, stock_after) AS stock_after
    FROM ledger WHERE verdict = 'OK'
    UNION ALL
    SELECT ts, seq, 2, product_id, to_warehouse_id, now[to_warehouse_id] - quantity,
           now[to_warehouse_id]
    FROM ledger WHERE verdict = 'OK' AND kind = 'TRANSFER' AND map_contains(was, to_warehouse_id))
SELECT row_number() OVER (ORDER BY ts, seq, leg) AS audit_id, seq, leg, product_id, warehouse_id,
       'ACTUALIZACION_STOCK' AS action, stock_before, stock_after
FROM changes WHERE stock_before <> stock_after ORDER BY audit_id DESC
"""

CLOSING_INVENTORY = f"{build_ledger_cte()}, {_STOCK_CHANGES_CTE} SELECT * FROM closing"

PURCHASE_RECEIPTS = f"""{build_ledger_cte("kind = 'PURCHASE'")}
SELECT seq, verdict, supplier_id, invoice_no, product_id, warehouse_id,
       if(verdict = 'OK', coalesce(quantity * unit_price, 0), NULL)::DECIMAL(38, 2) AS total,
       stock_after,
       {_DOCUMENT_NUMBER} + coalesce(greatest(
           (SELECT max(purchase_id) FROM purchases),
           (SELECT max(purchase_id) FROM purchase_lines)), 0) AS purchase_id,
       {_DOCUMENT_NUMBER} + (SELECT coalesce(max(line_id), 0) FROM purchase_lines) AS line_id
FROM ledger
"""

SALE_RECEIPTS = f"""{build_ledger_cte("kind = 'SALE'")}
SELECT seq, product_id, warehouse_id, verdict, if(verdict = 'SHORT', -20001, NULL) AS error_code,
       if(verdict = 'OK', quantity * unit_price, NULL)::DECIMAL(38, 2) AS total,
       if(verdict = 'OK', stock_after, NULL) AS stock_after,
       {_DOCUMENT_NUMBER} + coalesce(greatest(
           (SELECT max(sale_id) FROM sale_headers),
           (SELECT max(sale_id) FROM sale_details)), 0) AS sale_id,
       {_DOCUMENT_NUMBER} + (SELECT coalesce(max(line_id), 0) FROM sale_details) AS line_id
FROM ledger
"""

TRANSFER_VERDICTS = f"""{build_ledger_cte("kind = 'TRANSFER'")}
SELECT seq, product_id, verdict, if(verdict = 'SHORT', -20002, NULL) AS error_code,
       if(verdict = 'OK', stock_after, NULL) AS origin_after,
       if(verdict = 'OK', now[to_warehouse_id], NULL) AS destination_after
FROM ledger
"""

SALES_WITH_CANCELLATIONS = """
WITH RECURSIVE
requests AS (SELECT DISTINCT * FROM stock_requests),
sales AS MATERIALIZED (
    SELECT *, product_id IS NOT NULL AND warehouse_id IS NOT NULL AND quantity >= 1 AS usable,
           (SELECT min({'ts': c.ts, 'seq': c.seq}) FROM requests c
            WHERE c.kind = 'CANCEL' AND c.invoice_no = s.invoice_no
              AND (c.ts, c.seq) > (s.ts, s.seq)) AS undo
    FROM requests s WHERE kind = 'SALE'),
steps AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY product_id, warehouse_id ORDER BY moment, request, seq) AS n
    FROM (SELECT *, ts AS moment, seq AS request, true AS sells FROM sales WHERE usable
          UNION ALL
          SELECT *, undo.ts, undo.seq, false FROM sales WHERE usable AND undo IS NOT NULL)),
states(product_id, warehouse_id, done, stock, accepted, sale, ok) AS (
    SELECT product_id, warehouse_id, 0::BIGINT, if(i.product_id IS NULL, 0, stock),
           []::BIGINT[], NULL::BIGINT, false
    FROM (SELECT DISTINCT product_id, warehouse_id FROM steps)
    LEFT JOIN inventory i USING (product_id, warehouse_id)
    UNION ALL
    SELECT product_id, warehouse_id, n,
           CASE WHEN takes THEN stock - quantity
                WHEN NOT sells AND list_contains(accepted, seq) THEN stock + quantity
                ELSE stock END,
           if(takes, list_append(accepted, seq), accepted), if(sells, seq, NULL), takes
    FROM (SELECT *, sells AND (stock < quantity) IS NOT TRUE AS takes
          FROM states JOIN steps USING (product_id, warehouse_id) WHERE n = done + 1))
SELECT seq, s.product_id, s.warehouse_id,
       CASE WHEN ok THEN 'OK' WHEN usable THEN 'SHORT' ELSE 'INVALID' END AS verdict,
       if(ok, stock, NULL) AS stock_after, if(ok, undo.seq, NULL) AS cancelled_by,
       CASE WHEN ok THEN if(undo IS NULL, 'COMPLETADA', 'ANULADA') END AS status
FROM sales s LEFT JOIN states ON sale = seq
"""

_RESTOCK_CTE = """
returned AS (
    SELECT product_id, warehouse_id, sum(quantity)::BIGINT AS units, max(ts) AS returned_at
    FROM cancellations JOIN sale_details USING (sale_id) WHERE quantity >= 1 GROUP BY ALL)
SELECT product_id, warehouse_id, coalesce(units, 0) AS units_returned,
       stock + coalesce(units, 0) AS stock, coalesce(returned_at, updated_at) AS updated_at
FROM inventory LEFT JOIN returned USING (product_id, warehouse_id)"""

RESTOCKED_INVENTORY = f"""
WITH cancellations AS (SELECT DISTINCT seq, ts, sale_id FROM stock_requests WHERE kind = 'CANCEL'),
{_RESTOCK_CTE}
"""

INVENTORY_RESTOCKED_ONCE = f"""
WITH cancellations AS (
    SELECT sale_id, min(ts) AS ts FROM stock_requests LEFT JOIN sale_headers USING (sale_id)
    WHERE kind = 'CANCEL' AND status IS DISTINCT FROM 'ANULADA' GROUP BY ALL),
{_RESTOCK_CTE}
"""

INVOICE_CANCELLATIONS = """
WITH matched AS (
    SELECT seq, ts, invoice_no, count(sale_id) AS sales, min(sale_id) AS found,
           min(status) AS status
    FROM (SELECT DISTINCT seq, ts, invoice_no FROM stock_requests WHERE kind = 'CANCEL')
    LEFT JOIN sale_headers USING (invoice_no) GROUP BY ALL),
outcomes AS (
    SELECT seq, if(sales = 1, found, NULL) AS sale_id,
           CASE WHEN sales = 0 THEN 'UNKNOWN' WHEN sales > 1 THEN 'AMBIGUOUS'
                WHEN status = 'ANULADA'
                  OR row_number() OVER (PARTITION BY invoice_no ORDER BY ts, seq) > 1 THEN 'ALREADY'
                ELSE 'CANCELLED' END AS outcome
    FROM matched),
returnable AS (
    SELECT * FROM sale_details SEMI JOIN inventory USING (product_id, warehouse_id)
    WHERE quantity > 0)
SELECT seq, outcome, o.sale_id, count(quantity) AS lines_returned,
       coalesce(sum(quantity), 0)::BIGINT AS units_returned
FROM outcomes o LEFT JOIN returnable r ON r.sale_id = o.sale_id AND outcome = 'CANCELLED'
GROUP BY ALL
"""

COUNT_AUDIT = """
WITH counts AS (
    SELECT product_id, warehouse_id, last(quantity ORDER BY ts, seq) AS stock_after
    FROM stock_requests WHERE kind = 'ADJUST' AND quantity >= 0 GROUP BY ALL)
SELECT product_id, warehouse_id, 'ACTUALIZACION_STOCK' AS action, stock AS stock_before, stock_after
FROM inventory JOIN counts USING (product_id, warehouse_id) WHERE stock <> stock_after
"""

STOCK_CARD = f"""{build_ledger_cte()}, {_STOCK_CHANGES_CTE}
SELECT product_id, t.warehouse_id,
       first(if(map_contains(was, t.warehouse_id), old_stock, 0) ORDER BY n) AS opening_stock,
       sum(if(t.kind = 'PURCHASE', quantity, 0))::BIGINT AS purchased,
       sum(if(t.kind = 'CANCEL', quantity, 0))::BIGINT AS returned,
       sum(if(t.kind = 'TRANSFER' AND t.warehouse_id = l.to_warehouse_id, quantity, 0))::BIGINT
           AS received,
       sum(if(t.kind = 'TRANSFER' AND t.warehouse_id = l.warehouse_id, quantity, 0))::BIGINT
           AS sent,
       sum(if(t.kind = 'SALE', quantity, 0))::BIGINT AS sold,
       coalesce(sum(if(t.kind = 'ADJUST', new_stock - old_stock, 0)), 0)::BIGINT AS corrected,
       last(new_stock ORDER BY n) AS closing_stock
FROM touches t JOIN ledger l USING (product_id, n) GROUP BY ALL
"""

LOST_SALES = f"""{build_ledger_cte()}
SELECT product_id, warehouse_id, count(*) AS refused_requests,
       sum(quantity)::BIGINT AS refused_units,
       coalesce(sum(quantity * unit_price), 0) AS lost_revenue,
       count(*) FILTER (len(list_filter(map_entries(was),
           lambda e: e.key <> warehouse_id AND e.value >= quantity)) > 0) AS servable_elsewhere
FROM ledger WHERE kind = 'SALE' AND verdict = 'SHORT' GROUP BY product_id, warehouse_id
"""

STOCKOUT_PERIODS = f"""{build_ledger_cte()}, {_STOCK_CHANGES_CTE},
levels AS (
    SELECT product_id, warehouse_id, 0 AS n, NULL::TIMESTAMP AS ts, (stock <= 0) IS TRUE AS is_out
    FROM inventory
    UNION ALL
    SELECT product_id, warehouse_id, max(n), ts, (last(new_stock ORDER BY n) <= 0) IS TRUE
    FROM touches GROUP BY product_id, warehouse_id, ts, seq),
turns AS (
    SELECT * FROM levels
    QUALIFY is_out <> lag(is_out, 1, false) OVER (PARTITION BY product_id, warehouse_id ORDER BY n))
SELECT product_id, warehouse_id, count(*) FILTER (is_out) OVER stock_row AS period,
       ts AS started_at, lead(ts) OVER stock_row AS ended_at
FROM turns WINDOW stock_row AS (PARTITION BY product_id, warehouse_id ORDER BY n) QUALIFY is_out
"""

DAILY_STOCK_VALUE = f"""{build_ledger_cte()}, {_STOCK_CHANGES_CTE},
days AS (
    SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS stock_date
    FROM stock_requests),
levels AS (
    SELECT product_id, warehouse_id, DATE '0001-01-01' AS since, stock FROM inventory
    UNION ALL
    SELECT product_id, warehouse_id, ts::DATE, last(new_stock ORDER BY n)
    FROM touches GROUP BY ALL),
row_days AS (
    SELECT product_id, warehouse_id, unnest((SELECT list(stock_date) FROM days)) AS stock_date
    FROM closing)
SELECT d.warehouse_id, stock_date, coalesce(sum(stock), 0)::BIGINT AS units,
       coalesce(sum(stock * purchase_price), 0) AS stock_value
FROM row_days d
ASOF LEFT JOIN levels l
  ON l.product_id = d.product_id AND l.warehouse_id = d.warehouse_id AND stock_date >= since
LEFT JOIN products p ON p.product_id = d.product_id
GROUP BY ALL
"""

DELIVERY_TRACE = """
WITH RECURSIVE
usable AS (
    SELECT DISTINCT * FROM stock_requests
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND quantity > 0),
transfers AS MATERIALIZED (
    SELECT *, count(DISTINCT to_warehouse_id) OVER (PARTITION BY product_id) AS destinations
    FROM usable WHERE kind = 'TRANSFER' AND to_warehouse_id IS NOT NULL),
chains(product_id, warehouse_id, ts, seq, hops) AS (
    (SELECT product_id, warehouse_id, ts, seq, 0 FROM usable WHERE kind = 'PURCHASE'
     QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ts, seq) = 1)
    UNION
    SELECT product_id, t.to_warehouse_id, t.ts, t.seq, hops + 1
    FROM chains c JOIN transfers t USING (product_id, warehouse_id)
    WHERE (t.ts, t.seq) > (c.ts, c.seq) AND hops < destinations)
SELECT product_id, warehouse_id, min(ts) AS reached_at, min(hops) AS hops FROM chains GROUP BY ALL
"""
