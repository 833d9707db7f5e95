"""Product and category lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.text import is_blank
from tallyhouse.vocabulary import ACTIVE, NO_CATEGORY


def is_active() -> Column:
    """Return a predicate that matches active products."""
    return col("status") == ACTIVE


def with_category_name(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category``: the unmodified name, or a placeholder if it is blank or unknown."""
    category_names = categories.filter(~is_blank("name")).select(
        "category_id", col("name").alias("category")
    )
    return products.join(category_names, "category_id", "left").fillna(
        {"category": NO_CATEGORY}
    )


def with_product_category(
    df: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add the ``category`` of each row's product. Unknown products get the placeholder."""
    product_categories = with_category_name(products, categories).select(
        "product_id", "category"
    )
    return df.join(product_categories, "product_id", "left").fillna(
        {"category": NO_CATEGORY}
    )


def get_price_list(
    products: DataFrame, category_id: int | None = None, product_id: int | None = None
) -> DataFrame:
    """Return purchase and sale prices in product order, optionally for one category or product."""
    for column, value in (("category_id", category_id), ("product_id", product_id)):
        if value is not None:
            products = products.filter(col(column) == value)
    prices = products.select(
        "product_id", "name", "category_id", "purchase_price", "sale_price"
    )
    return prices.orderBy("product_id")
