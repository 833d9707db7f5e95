"""Parse the application event log: JSON documents with a fixed envelope and a schemaless payload.

All transformations are row-wise, so they work on both batch and streaming DataFrames.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    flatten,
    inline,
    is_variant_null,
    isnotnull,
    lit,
    map_entries,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.json_values import (
    as_array,
    as_boolean,
    as_integer,
    as_object,
    as_string,
    may_lose_precision,
    parse_iso_timestamp,
    get_field,
    parse_json_verbatim,
    to_json_verbatim,
    normalise_iso_date,
    with_parsed_json,
)
from tallyhouse.vocabulary import LOW_STOCK_ALERT, NEW_PRODUCT, STOCK_UPDATE

EVENT_COLUMNS = (
    "log_id",
    "event_time",
    "event_type",
    "user_name",
    "product_id",
    "source_ip",
    "details",
    "exact_details",
)


def parse_log(log: DataFrame) -> DataFrame:
    """Parse each ``body`` into typed envelope columns and a variant payload, ``details``.

    If the body is not a single valid JSON object, ``parsed`` is false and the other new columns are
    null. Where the variant may have rounded a number, ``exact_details`` holds the payload as JSON.
    """
    body = col("body")
    starts_with_brace = btrim(body, lit(" \t\r\n")).startswith("{")
    details = get_field("document", "detalles")
    marker = xxhash64(body)
    exact_details = to_json_verbatim(
        get_field(parse_json_verbatim(body, marker), "detalles"), marker
    )
    return (
        with_parsed_json(log, "document", when(starts_with_brace, body))
        .withColumns(
            {
                "parsed": isnotnull("document"),
                "event_time": as_string(get_field("document", "fecha_evento")),
                "event_type": as_string(get_field("document", "tipo_evento")),
                "user_name": as_string(get_field("document", "usuario")),
                "product_id": as_integer(get_field("document", "producto_id")),
                "source_ip": as_string(get_field("document", "ip_origen")),
                "details": when(~is_variant_null(details), details),
            }
        )
        .withColumn("event_time", normalise_iso_date(col("event_time")))
        .withColumn("event_time", parse_iso_timestamp(col("event_time")))
        .withColumn(
            "exact_details",
            when(isnotnull("details") & may_lose_precision(body), exact_details),
        )
        .drop("document")
    )


def with_details_as_text(events: DataFrame) -> DataFrame:
    """Convert the ``details`` of stored events to a JSON string, preserving the exact logged value."""
    details_json = coalesce("exact_details", to_json("details"))
    return events.withColumn("details", details_json).drop("exact_details")


def _get_detail_field(name: str) -> Column:
    return get_field("details", name)


def _get_old_and_new_quantities() -> tuple[Column, Column]:
    return as_integer(_get_detail_field("cantidad_anterior")), as_integer(
        _get_detail_field("cantidad_nueva")
    )


def extract_stock_updates(events: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Extract stock update events into typed columns, followed by ``extra_columns``."""
    before, after = _get_old_and_new_quantities()
    return events.filter(col("event_type") == STOCK_UPDATE).select(
        "log_id",
        "event_time",
        "user_name",
        "product_id",
        before.alias("quantity_before"),
        after.alias("quantity_after"),
        as_string(_get_detail_field("motivo")).alias("reason"),
        *extra_columns,
    )


def extract_low_stock_events(
    events: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Extract low-stock alert events into typed columns, followed by ``extra_columns``."""
    return events.filter(col("event_type") == LOW_STOCK_ALERT).select(
        "log_id",
        "event_time",
        "product_id",
        as_integer(_get_detail_field("stock_actual")).alias("stock"),
        as_integer(_get_detail_field("umbral_minimo")).alias("threshold"),
        as_boolean(_get_detail_field("alerta_enviada")).alias("alert_sent"),
        *extra_columns,
    )


def stock_signals(events: DataFrame) -> DataFrame:
    """Return the alerts (``is_alert``) and restocks that have an event time and a product id."""
    before, after = _get_old_and_new_quantities()
    is_alert = col("event_type") == LOW_STOCK_ALERT
    is_restock = (col("event_type") == STOCK_UPDATE) & (after > before)
    signals = events.filter(is_alert | is_restock)
    return signals.select(
        "log_id", "product_id", "event_time", is_alert.alias("is_alert")
    ).dropna()


def new_products(events: DataFrame) -> DataFrame:
    """Extract product registration events, with tags as an array and specifications as a map."""
    tags = as_array(_get_detail_field("etiquetas_extra")).cast("array<string>")
    specifications = as_object(_get_detail_field("especificaciones_tecnicas")).cast(
        "map<string, string>"
    )
    return events.filter(col("event_type") == NEW_PRODUCT).select(
        "log_id",
        "event_time",
        "product_id",
        as_string(_get_detail_field("categoria")).alias("category"),
        tags.alias("tags"),
        specifications.alias("specifications"),
    )


def explode_product_attributes(registrations: DataFrame) -> DataFrame:
    """Explode ``new_products`` to long format: one row per category, tag and specification."""

    def build_attribute(attribute: str, name: Column, value: Column) -> Column:
        return struct(
            lit(attribute).alias("attribute"), name.alias("name"), value.alias("value")
        )

    attribute_arrays = array(
        array(build_attribute("CATEGORY", lit("categoria"), col("category"))),
        transform(
            "tags",
            lambda tag, index: build_attribute("TAG", (index + 1).cast("string"), tag),
        ),
        transform(
            map_entries("specifications"),
            lambda entry: build_attribute("SPEC", entry.key, entry.value),
        ),
    )
    return registrations.select(
        "log_id",
        "event_time",
        "product_id",
        inline(flatten(array_compact(attribute_arrays))),
    )


def build_alert_documents(
    low_stock: DataFrame,
    raised_at: datetime,
    user_name: str = "tallyhouse",
    source_ip: str = "127.0.0.1",
) -> DataFrame:
    """Build an unsent alert document per low-stock product. A naive datetime is treated as UTC."""
    raised_at_utc = (
        raised_at.astimezone(UTC).replace(tzinfo=None)
        if raised_at.tzinfo
        else raised_at
    )
    details = struct(
        col("total_stock").alias("stock_actual"),
        col("min_stock").alias("umbral_minimo"),
        lit(False).alias("alerta_enviada"),
    )
    return low_stock.select(
        lit(f"{raised_at_utc.isoformat()}Z").alias("fecha_evento"),
        lit(LOW_STOCK_ALERT).alias("tipo_evento"),
        lit(user_name).alias("usuario"),
        col("product_id").alias("producto_id"),
        details.alias("detalles"),
        lit(source_ip).alias("ip_origen"),
    )
