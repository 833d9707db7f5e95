"""Schema definitions for the operational tables, their feeds and the sales star schema."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
REVENUE = DecimalType(22, 2)
MONEY = DecimalType(38, 2)


def table_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CATEGORIES = table_schema(category_id=LONG, name=TEXT)
PRODUCTS = table_schema(
    product_id=LONG,
    name=TEXT,
    category_id=LONG,
    purchase_price=PRICE,
    sale_price=PRICE,
    min_stock=LONG,
    status=TEXT,
)
CUSTOMERS = table_schema(
    customer_id=LONG, first_names=TEXT, last_names=TEXT, identification=TEXT
)
INVENTORY = table_schema(
    product_id=LONG, warehouse_id=LONG, stock=LONG, updated_at=TIME
)
PURCHASES = table_schema(
    purchase_id=LONG, supplier_id=LONG, invoice_no=TEXT, total=AMOUNT, purchased_at=TIME
)
PURCHASE_LINES = table_schema(
    line_id=LONG,
    purchase_id=LONG,
    product_id=LONG,
    warehouse_id=LONG,
    quantity=LONG,
    unit_price=PRICE,
    subtotal=AMOUNT,
    changed_at=TIME,
)
SALE_HEADERS = table_schema(
    sale_id=LONG,
    customer_id=LONG,
    employee_id=LONG,
    invoice_no=TEXT,
    sold_at=TIME,
    total=AMOUNT,
    status=TEXT,
    recorded_at=TIME,
)
SALE_DETAILS = table_schema(
    line_id=LONG,
    sale_id=LONG,
    product_id=LONG,
    warehouse_id=LONG,
    quantity=LONG,
    unit_price=PRICE,
    subtotal=AMOUNT,
)

_CHANGE_METADATA = table_schema(update_id=LONG, changed_at=TIME)
PRODUCT_UPDATES = StructType(_CHANGE_METADATA.fields + PRODUCTS.fields)
CUSTOMER_UPDATES = StructType(_CHANGE_METADATA.fields + CUSTOMERS.fields)
STOCK_REQUESTS = table_schema(
    seq=LONG,
    ts=TIME,
    kind=TEXT,
    product_id=LONG,
    warehouse_id=LONG,
    to_warehouse_id=LONG,
    quantity=LONG,
    unit_price=PRICE,
    supplier_id=LONG,
    customer_id=LONG,
    employee_id=LONG,
    invoice_no=TEXT,
    sale_id=LONG,
)
EVENT_LOG = table_schema(log_id=LONG, body=TEXT)

OPERATIONAL_SCHEMAS = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "inventory": INVENTORY,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "sale_headers": SALE_HEADERS,
    "sale_details": SALE_DETAILS,
}
FEED_SCHEMAS = {
    "stock_requests": STOCK_REQUESTS,
    "product_updates": PRODUCT_UPDATES,
    "customer_updates": CUSTOMER_UPDATES,
    "event_log": EVENT_LOG,
}
EXTRACT_SCHEMAS = OPERATIONAL_SCHEMAS | FEED_SCHEMAS

STOCK_LEDGER = table_schema(
    seq=LONG,
    line_id=LONG,
    ts=TIME,
    kind=TEXT,
    product_id=LONG,
    warehouse_id=LONG,
    to_warehouse_id=LONG,
    quantity=LONG,
    unit_price=PRICE,
    supplier_id=LONG,
    customer_id=LONG,
    employee_id=LONG,
    invoice_no=TEXT,
    verdict=TEXT,
    stock_before=LONG,
    stock_after=LONG,
    destination_before=LONG,
    destination_after=LONG,
    cancelled_by=LONG,
)
# Map requests to the sales they created or cancelled; sale_id is null if no sale matched.
RECORDED_SALES = table_schema(seq=LONG, sale_id=LONG)
CANCELLED_SALES = table_schema(seq=LONG, ts=TIME, sale_id=LONG)

# In the star schema, added_in is the number of the load that inserted the row.
DIM_DATE = table_schema(
    date_key=LONG,
    date=DateType(),
    year=INT,
    quarter=INT,
    month=INT,
    month_name=TEXT,
    day=INT,
    added_in=INT,
)
DIM_PRODUCT = table_schema(
    product_key=LONG,
    product_id=LONG,
    product_name=TEXT,
    category=TEXT,
    current_price=PRICE,
    added_in=INT,
)
DIM_CUSTOMER = table_schema(
    customer_key=LONG,
    customer_id=LONG,
    full_name=TEXT,
    identification=TEXT,
    added_in=INT,
)
FACT_SALES = table_schema(
    fact_key=LONG,
    date_key=LONG,
    product_key=LONG,
    customer_key=LONG,
    quantity=LONG,
    amount=AMOUNT,
    sale_id=LONG,
    line_id=LONG,
    added_in=INT,
)
MONTHLY_SALES = table_schema(
    product_name=TEXT,
    category=TEXT,
    year=INT,
    month_name=TEXT,
    total_units=LONG,
    total_revenue=REVENUE,
)
LOAD_COUNTS = table_schema(
    load=INT,
    target=TEXT,
    rows_written=LONG,
    rows_rejected=LONG,
    rows_removed=LONG,
    rows_stored=LONG,
    units=LONG,
    revenue=MONEY,
)
CLOSING_METRICS = table_schema(
    run=INT,
    sales_posted=LONG,
    facts_added=LONG,
    inventory_value=MONEY,
    low_stock_products=LONG,
    product_rows=LONG,
    customer_rows=LONG,
    summary_rows=LONG,
    revenue=MONEY,
)
STAR_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "fact_sales": FACT_SALES,
    "monthly_sales": MONTHLY_SALES,
}
