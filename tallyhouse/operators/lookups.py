"""Purchase and sale lookups. ``invoices`` is a list or a DataFrame with an invoice_no column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.ordered import position, with_running_measures
from tallyhouse.operators.skew import deduplicate_for_lookup

Invoices = DataFrame | Sequence[str]


def _filter_by_invoice(headers: DataFrame, invoices: Invoices) -> DataFrame:
    if not isinstance(invoices, DataFrame):
        return headers.filter(col("invoice_no").isin(list(invoices)))
    invoice_numbers = deduplicate_for_lookup(invoices.select("invoice_no"))
    return headers.join(invoice_numbers, "invoice_no", "left_semi")


def get_purchases_by_invoice(
    purchases: DataFrame, lines: DataFrame, invoices: Invoices
) -> DataFrame:
    """Return the purchase lines for the given invoice numbers, each with its header's total."""
    return lines.join(_filter_by_invoice(purchases, invoices), "purchase_id").select(
        "line_id",
        "purchase_id",
        "invoice_no",
        "total",
        "quantity",
        "unit_price",
        "subtotal",
    )


def get_sales_by_invoice(headers: DataFrame, invoices: Invoices) -> DataFrame:
    """Return the sales with the given invoice numbers, regardless of status."""
    return _filter_by_invoice(headers, invoices).select(
        "sale_id", "customer_id", "employee_id", "invoice_no", "total", "status"
    )


def get_sale_lines_by_invoice(
    headers: DataFrame, lines: DataFrame, invoices: Invoices
) -> DataFrame:
    """Return the sale lines for the given invoice numbers."""
    return lines.join(
        _filter_by_invoice(headers, invoices), "sale_id", "left_semi"
    ).select(*lines.columns)


def list_history(df: DataFrame, key: str, newest_first: bool = True) -> DataFrame:
    """Sort ``df`` by its unique key and add the row number as ``position``."""
    return with_running_measures(
        df, [], [key], position=position(from_end=newest_first)
    ).orderBy("position")
