"""Stock functions exposed as Spark SQL UDFs."""

from pyspark.sql import DataFrame

from tallyhouse.vocabulary import CRITICAL, NORMAL, OUT_OF_STOCK

_FUNCTIONS = (
    """stock_total(id BIGINT) RETURNS BIGINT
    COMMENT 'Units of a product over all warehouses'
    RETURN coalesce((SELECT sum(stock) FROM inventory WHERE product_id = id), 0)""",
    f"""stock_status(id BIGINT) RETURNS STRING
    COMMENT 'Whether a product is sold out, critical or normal; an unknown one has minimum 0'
    RETURN coalesce(
        (SELECT CASE WHEN sum(stock) = 0 THEN '{OUT_OF_STOCK}'
                     WHEN sum(stock) <= if(bool_or(listed), max(min_stock), 0) THEN '{CRITICAL}'
                     WHEN count(stock) > 0 THEN '{NORMAL}' END
         FROM (SELECT product_id, stock, NULL AS min_stock, false AS listed FROM inventory
               UNION ALL SELECT product_id, NULL, min_stock, true FROM products)
         WHERE product_id = id),
        '{OUT_OF_STOCK}')""",
    """inventory_value() RETURNS DECIMAL(38, 2)
    COMMENT 'All stock of known products at current purchase prices'
    RETURN SELECT coalesce(sum(units * purchase_price), 0)
           FROM (SELECT product_id, sum(stock) AS units FROM inventory GROUP BY product_id)
           JOIN products USING (product_id)""",
)


def register_sql_functions(products: DataFrame, inventory: DataFrame) -> None:
    """Register both tables as temporary views, along with the three stock functions that use them.

    ``stock_total(id)``, ``stock_status(id)`` and ``inventory_value()`` are SQL UDFs, which Spark
    inlines: calling one on every row of a table is planned as one aggregation and one join.
    """
    products.createOrReplaceTempView("products")
    inventory.createOrReplaceTempView("inventory")
    for definition in _FUNCTIONS:
        products.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
