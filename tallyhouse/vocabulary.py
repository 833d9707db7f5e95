"""Domain constants for the retail chain's data. All are compared by exact match."""

# Product and sale statuses.
ACTIVE = "ACTIVO"
COMPLETED = "COMPLETADA"
CANCELLED = "ANULADA"

# Stock levels, and the default category for uncategorized products.
OUT_OF_STOCK = "AGOTADO"
CRITICAL = "CRÍTICO"
NORMAL = "NORMAL"
NO_CATEGORY = "SIN CATEGORIA"

# Low-stock alert message, formatted with the product name, current stock and minimum stock.
ALERT_MESSAGE_TEMPLATE = (
    "ALERTA: Producto: %s | Stock Actual: %d | Mínimo Requerido: %d"
)

# Application log event types. STOCK_UPDATE is also the action recorded in audit rows.
STOCK_UPDATE = "ACTUALIZACION_STOCK"
LOW_STOCK_ALERT = "ALERTA_STOCK_BAJO"
NEW_PRODUCT = "REGISTRO_PRODUCTO_NUEVO"

# Business rule error codes.
SALE_INSUFFICIENT_STOCK_CODE = -20001
TRANSFER_INSUFFICIENT_STOCK_CODE = -20002
PRICE_RULE_VIOLATION_CODE = -20003

# Kinds of stock request.
PURCHASE = "PURCHASE"
SALE = "SALE"
TRANSFER = "TRANSFER"
ADJUST = "ADJUST"
CANCEL = "CANCEL"

# Stock movement validation statuses.
OK = "OK"
SHORT = "SHORT"
NO_ROW = "NO_ROW"
INVALID = "INVALID"

# Quarantine reason and request outcome, respectively, for a cancellation with no matching sale.
NO_SALE = "NO_SALE"
UNMATCHED = "UNMATCHED"
