"""DuckDB reference queries for the expected results of the ``pricing`` plans."""

from tallyhouse.plans.common_sql import IS_STALE

PRICE_LIST = """
SELECT product_id, name, category_id, purchase_price, sale_price
FROM products WHERE category_id = 3 ORDER BY product_id
"""

UPDATE_VERDICTS = """
WITH attempts AS (
    SELECT DISTINCT *, (sale_price <= purchase_price) IS NOT TRUE AS accepted FROM product_updates),
judged AS (
    SELECT *, list(sale_price) FILTER (accepted) OVER (
        PARTITION BY product_id ORDER BY changed_at, update_id) AS written
    FROM attempts)
SELECT update_id, product_id,
       if(p.product_id IS NOT NULL OR len(written) > accepted::INT, 'UPDATE', 'INSERT')
           AS operation,
       accepted, if(accepted, NULL, -20003) AS error_code,
       if(len(written) > 0, written[-1], p.sale_price) AS price_after
FROM judged LEFT JOIN products p USING (product_id)
"""

PRICE_HISTORY = """
WITH prices AS (
    SELECT product_id, NULL::TIMESTAMP AS valid_from, sale_price FROM products
    UNION ALL
    SELECT product_id, changed_at, last(sale_price ORDER BY update_id)
    FROM product_updates WHERE (sale_price <= purchase_price) IS NOT TRUE GROUP BY ALL),
changes AS (
    SELECT * FROM prices WINDOW w AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR sale_price IS DISTINCT FROM lag(sale_price) OVER w)
SELECT product_id, (row_number() OVER w)::INT AS version, sale_price, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
"""

REPRICED_CATEGORY = """
WITH proposals AS (
    SELECT product_id, sale_price AS old_price,
           if(category_id = 3 AND status = 'ACTIVO', round(sale_price * 1.1, 2), NULL)
               ::DECIMAL(12, 2) AS proposed_price,
           (proposed_price <= purchase_price OR abs(proposed_price) >= 100000000) IS TRUE AS offends
    FROM products)
SELECT *, if((SELECT bool_or(offends) FROM proposals), old_price,
             coalesce(proposed_price, old_price))::DECIMAL(10, 2) AS sale_price
FROM proposals
"""


def _price_change_sql(source_cte: str, factor: str) -> str:
    return f"""
    SELECT * EXCLUDE (proposed, refused) REPLACE (
        if(refused, sale_price, proposed)::DECIMAL(10, 2) AS sale_price,
        outcomes || if(refused, 'R', 'A') AS outcomes)
    FROM (SELECT *, round(sale_price * {factor}, 2) AS proposed,
                 bool_or(proposed <= purchase_price OR abs(proposed) >= 100000000)
                     OVER (PARTITION BY category_id) AS refused
          FROM {source_cte})"""


REPRICED_CATEGORIES = f"""
WITH opening AS (
    SELECT product_id, category_id, sale_price AS old_price, sale_price, '' AS outcomes,
           purchase_price
    FROM products SEMI JOIN categories USING (category_id) WHERE status = 'ACTIVO'),
after_1 AS ({_price_change_sql("opening", "1.04")}),
after_2 AS ({_price_change_sql("after_1", "0.85")}),
after_3 AS ({_price_change_sql("after_2", "0.95")}),
after_4 AS ({_price_change_sql("after_3", "1.025")})
SELECT * EXCLUDE (purchase_price) FROM after_4
"""

_IDLE_PRODUCTS_CTE = f"""
idle AS (
    SELECT product_id, cuts, sale_price, purchase_price FROM products
    JOIN (SELECT product_id, count(*) AS cuts FROM inventory WHERE {IS_STALE} GROUP BY ALL)
    USING (product_id))"""

_PRICE_AFTER_MARKDOWNS = """list_reduce(
    list_resize([sale_price], cuts + 1), lambda price, _: round(price * 0.90, 2)::DECIMAL(10, 2))"""

MARKDOWNS = f"""
WITH RECURSIVE {_IDLE_PRODUCTS_CTE},
steps(product_id, done, price, offends) AS (
    SELECT product_id, 0, sale_price, false FROM idle
    UNION ALL
    SELECT product_id, done + 1, round(price * 0.90, 2),
           offends OR (round(price * 0.90, 2) <= purchase_price) IS TRUE
    FROM steps JOIN idle USING (product_id) WHERE done < cuts)
SELECT product_id, cuts, sale_price AS old_price, price AS proposed_price,
       if(offends, sale_price, price) AS sale_price, if(offends, -20003, NULL) AS error_code
FROM steps JOIN idle USING (product_id) WHERE done = cuts
"""

CLEARANCE_PRICES = f"""
WITH RECURSIVE {_IDLE_PRODUCTS_CTE},
states(product_id, cuts, purchase_price, runs, sale_price) AS (
    SELECT product_id, cuts, purchase_price, 0, sale_price FROM idle WHERE sale_price IS NOT NULL
    UNION ALL
    SELECT product_id, cuts, purchase_price, runs + 1, {_PRICE_AFTER_MARKDOWNS} AS lower_price FROM states
    WHERE (lower_price <= purchase_price) IS NOT TRUE AND lower_price <> sale_price)
SELECT product_id, cuts AS cuts_per_run, runs, sale_price AS final_price,
       if({_PRICE_AFTER_MARKDOWNS} <= purchase_price, 'PRICE_RULE', 'NO_CHANGE') AS stop_reason
FROM states QUALIFY runs = max(runs) OVER (PARTITION BY product_id)
"""
