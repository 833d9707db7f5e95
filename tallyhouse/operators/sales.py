"""Sales analysis computed directly from the operational tables.

``sold_lines`` is the result of ``get_sold_lines``; ``categorised_lines`` also includes each line's
``category``.
"""

from datetime import date
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    row_number,
    sequence,
    to_date,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from tallyhouse.functions.calendar import (
    month_start,
    period_labels,
    timestamp_ntz_literal,
)
from tallyhouse.functions.money import line_amount, total
from tallyhouse.operators.catalog import with_product_category
from tallyhouse.operators.ordered import (
    last_before,
    position,
    with_running_measures,
    sum_before,
)
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.operators.stock import compute_stock_totals
from tallyhouse.sources.scratch import materialize
from tallyhouse.vocabulary import CANCELLED


def get_valid_sales(headers: DataFrame) -> DataFrame:
    """Return sales with a timestamp and a non-null status other than cancelled."""
    return headers.filter(isnotnull("sold_at") & (col("status") != CANCELLED))


def recorded_before(headers: DataFrame, cutoff: date) -> DataFrame:
    """Return sales recorded in the database before the start of the ``cutoff`` date."""
    return headers.filter(col("recorded_at") < timestamp_ntz_literal(cutoff))


def get_sold_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of valid sales with their ``amount``, sale timestamp and customer."""
    sales = get_valid_sales(headers).select("sale_id", "customer_id", "sold_at")
    return lines.join(sales, "sale_id").withColumn("amount", line_amount())


def build_sales_rollup(categorised_lines: DataFrame) -> DataFrame:
    """Roll up exact sale and customer counts, units and revenue by category and period.

    The periods are month, quarter, year and ALL. A sale has one customer and one month, so sale
    counts are additive. Customer counts are made additive by counting each customer only in their
    first purchase month of the period. This allows rows to be pre-aggregated before they are
    exploded into the four periods.
    """
    sum_exprs = [total(name).alias(name) for name in ("sale_count", "units", "revenue")]
    customer_window = Window.partitionBy("category", "customer_id").orderBy("month")
    is_first = isnull("previous") | ~array_contains(
        period_labels("previous"), col("period")
    )
    return (
        prepare_for_skew_join(categorised_lines)
        .groupBy("category", "customer_id", month_start("sold_at").alias("month"))
        .agg(
            count_distinct("sale_id").alias("sale_count"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("revenue"),
        )
        .withColumn("previous", lag("month").over(customer_window))
        .groupBy("category", "month", "previous")
        .agg(count("customer_id").alias("customers"), *sum_exprs)
        .withColumn("period", explode(period_labels("month")))
        .groupBy("category", "period")
        .agg(
            total(when(is_first, col("customers"))).alias("customer_count"), *sum_exprs
        )
        .select(
            "category", "period", "sale_count", "customer_count", "units", "revenue"
        )
    )


def compute_sales_growth(categorised_lines: DataFrame) -> DataFrame:
    """Compute monthly revenue per category with month-over-month and year-over-year ratios.

    Months without sales count as 0. The window functions run on one row per category and month.
    """
    monthly_revenue = materialize(
        categorised_lines.groupBy(
            "category", month_start("sold_at").alias("month_start")
        ).agg(F.sum("amount").alias("revenue"))
    )
    calendar = monthly_revenue.agg(
        sequence(F.min("month_start"), F.max("month_start"), expr("INTERVAL 1 MONTH"))
    )
    grid = (
        monthly_revenue.select("category")
        .distinct()
        .withColumn("months", calendar.scalar())
    )
    category_window = Window.partitionBy("category").orderBy("month_start")
    ytd_window = Window.partitionBy("category", year("month_start")).orderBy(
        "month_start"
    )

    def compute_growth_ratio(lag_months: int) -> Column:
        prior_revenue = lag("revenue", lag_months).over(category_window).cast("double")
        return when(prior_revenue > 0, col("revenue").cast("double") / prior_revenue)

    return (
        grid.select("category", explode("months").alias("month_start"))
        .join(monthly_revenue, ["category", "month_start"], "left")
        .withColumn("revenue", zeroifnull("revenue"))
        .withColumns(
            {
                "year_to_date": F.sum("revenue").over(ytd_window),
                "vs_last_month": compute_growth_ratio(1),
                "vs_last_year": compute_growth_ratio(12),
            }
        )
    )


def get_top_products_by_month(
    sold_lines: DataFrame, products: DataFrame, categories: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each category and month.

    Spark applies the rank limit within each task before shuffling by category and month.
    """
    monthly_sales = (
        sold_lines.filter(isnotnull("product_id"))
        .groupBy("product_id", month_start("sold_at").alias("month_start"))
        .agg(total("quantity").alias("units"), total("amount").alias("revenue"))
    )
    window = Window.partitionBy("category", "month_start").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        with_product_category(monthly_sales, products, categories)
        .withColumn("position", row_number().over(window))
        .filter(col("position") <= top_n)
        .select("category", "month_start", "position", "product_id", "units", "revenue")
    )


def assign_abc_classes(
    sold_lines: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank all products by revenue and classify each by the cumulative share ranked above it."""
    sales_totals = sold_lines.groupBy("product_id").agg(
        F.sum("amount").alias("revenue")
    )
    product_revenue = materialize(
        compute_stock_totals(products, inventory)
        .join(sales_totals, "product_id", "left")
        .withColumn("revenue", zeroifnull("revenue"))
    )
    revenue = col("revenue")
    total_revenue = product_revenue.filter(revenue > 0).agg(total(revenue)).first()[0]
    ranked = with_running_measures(
        product_revenue,
        [],
        [-revenue, "product_id"],
        position=position(),
        ahead=sum_before(revenue),
    )

    def is_within_share(share: Decimal) -> Column:
        # Round up explicitly; Spark would otherwise round to the nearest cent when comparing.
        threshold = (total_revenue * share).quantize(Decimal("0.01"), ROUND_CEILING)
        return (revenue > 0) & (col("ahead") < threshold)

    abc_class = (
        when(is_within_share(a_share), "A")
        .when(is_within_share(b_share), "B")
        .otherwise("C")
    )
    return ranked.withColumn("abc_class", abc_class).drop("ahead")


def compute_gross_margin(
    sold_lines: DataFrame, deliveries: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly margin per product, costing each line at the purchase price as of its sale.

    Deliveries and sales are unioned into one timeline per product, and the latest price is
    forward-filled. The current purchase price is the fallback for sales before any delivery.
    """
    prices = deliveries.filter(isnotnull("unit_price")).select(
        "product_id",
        col("purchased_at").alias("at"),
        lit(False).alias("is_sale"),
        "line_id",
        "unit_price",
    )
    sales = sold_lines.select(
        "product_id",
        col("sold_at").alias("at"),
        lit(True).alias("is_sale"),
        "line_id",
        "quantity",
        "amount",
    ).dropna()
    fallback_prices = products.select(
        "product_id", col("purchase_price").alias("unit_price")
    )
    timeline = materialize(
        prices.unionByName(fallback_prices, allowMissingColumns=True).unionByName(
            sales, allowMissingColumns=True
        )
    )
    unit_cost = last_before(col("unit_price"))
    return (
        with_running_measures(
            timeline, ["product_id"], ["at", "is_sale", "line_id"], paid=unit_cost
        )
        .withColumn("cost", col("quantity") * col("paid"))
        .filter(isnotnull("cost"))
        .groupBy("product_id", month_start("at").alias("month_start"))
        .agg(
            count("*").alias("line_count"),
            F.sum("amount").alias("revenue"),
            F.sum("cost").alias("cost"),
            (F.sum("amount") - F.sum("cost")).alias("margin"),
            count_if(col("amount") <= col("cost")).alias("loss_lines"),
        )
    )


def find_duplicate_sales(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Find sales with the same customer, date and lines as a sale with a lower ID.

    Lines are compared using a 128-bit fingerprint, the sum of their hashes. It is independent of
    line order, accounts for repeated lines, and supports partial aggregation for sales of any size.
    """
    compare_cols = ["product_id", "quantity", "unit_price"]
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_cols = [*compare_cols, *map(isnull, compare_cols)]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_cols).cast("decimal(20, 0)")) for seed in (1, 2)
    ]
    fingerprints = lines.groupBy("sale_id").agg(
        count("*").alias("line_count"), array(*hash_sums).alias("fingerprint")
    )
    sales = materialize(
        get_valid_sales(headers)
        .filter(isnotnull("customer_id"))
        .select("sale_id", "invoice_no", "customer_id", to_date("sold_at").alias("day"))
        .join(fingerprints, "sale_id")
    )
    match_keys = ["customer_id", "day", "line_count", "fingerprint"]
    originals = (
        sales.groupBy(*match_keys)
        .agg(
            count("*").alias("entries"),
            F.min("sale_id").alias("first_sale_id"),
            min_by("invoice_no", "sale_id").alias("first_invoice_no"),
        )
        .filter("entries > 1")
    )
    same_invoice = coalesce(col("invoice_no") == col("first_invoice_no"), lit(False))
    return (
        sales.join(prepare_for_skew_join(originals), match_keys)
        .filter("sale_id > first_sale_id")
        .select(
            "sale_id", "first_sale_id", "line_count", same_invoice.alias("same_invoice")
        )
    )
