"""Declared schemas of the raw marketplace tables.

Each raw table is read with these column types rather than inferred ones, so zip
prefixes keep their leading zeros and identifiers stay text. ``TABLE_LABELS`` gives
the name each table carries in quality reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

PRODUCTS = _schema(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_name_length", _I),
    ("product_description_length", _I),
    ("product_photos_qty", _I),
    ("product_weight_g", _I),
    ("product_length_cm", _I),
    ("product_height_cm", _I),
    ("product_width_cm", _I),
)

ORDERS = _schema(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

ORDER_ITEMS = _schema(
    ("order_id", _S),
    ("order_item_id", _I),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", _D),
    ("freight_value", _D),
)

ORDER_STATUS_CHANGES = _schema(
    ("change_id", _L),
    ("order_id", _S),
    ("order_status", _S),
    ("status_at", _TS),
    ("order_delivered_customer_date", _TS),
    ("received_at", _TS),
)

PAYMENTS = _schema(("payment_id", _L), ("order_id", _S), ("payment_type", _S), ("instalments", _I), ("amount", _D))

SELLERS = _schema(("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S), ("seller_state", _S))

ZIP_LOCATIONS = _schema(("zip_code_prefix", _S), ("latitude", _D), ("longitude", _D))

# Source file name -> declared schema.
DECLARED = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_status_changes": ORDER_STATUS_CHANGES,
    "payments": PAYMENTS,
    "sellers": SELLERS,
    "zip_locations": ZIP_LOCATIONS,
}

# Source file name -> the table name used in quality and landing reports.
TABLE_LABELS = {
    "customers": "customers",
    "products": "products",
    "shop_orders": "orders",
    "order_items": "OrderItems",
}

# Business key of each raw table, as deduplicated by its silver job.
BUSINESS_KEYS = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
}
