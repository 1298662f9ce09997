"""Declared schemas of the nine raw shop tables.

Timestamps carry no time zone, money is ``decimal(10,2)`` and the
``_at`` columns of deliveries, returns and memberships are dates.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("registered_at", TimestampNTZType()),
    ("country", StringType()),
    ("city", StringType()),
    ("acquisition_channel", StringType()),
)

PRODUCTS = _schema(
    ("product_id", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("brand", StringType()),
    ("price", MONEY),
    ("listed_at", DateType()),
)

WEB_EVENTS = _schema(
    ("event_id", StringType()),
    ("customer_id", StringType()),
    ("event_name", StringType()),
    ("event_timestamp", TimestampNTZType()),
    ("properties", StringType()),
)

SHOP_ORDERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("ordered_at", TimestampNTZType()),
    ("status", StringType()),
    ("total_amount", MONEY),
    ("discount_amount", MONEY),
    ("payment_method", StringType()),
    ("shipping_method", StringType()),
)

ORDER_ITEMS = _schema(
    ("order_item_id", StringType()),
    ("order_id", StringType()),
    ("product_id", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
)

DELIVERIES = _schema(
    ("delivery_id", StringType()),
    ("order_id", StringType()),
    ("carrier", StringType()),
    ("warehouse_city", StringType()),
    ("shipped_at", DateType()),
    ("estimated_delivery_at", DateType()),
    ("delivered_at", DateType()),
    ("delivery_status", StringType()),
)

ORDER_RETURNS = _schema(
    ("return_id", StringType()),
    ("order_id", StringType()),
    ("order_item_id", StringType()),
    ("initiated_at", DateType()),
    ("received_at", DateType()),
    ("reason", StringType()),
    ("refund_amount", MONEY),
)

MEMBERSHIPS = _schema(
    ("membership_id", StringType()),
    ("customer_id", StringType()),
    ("plan_name", StringType()),
    ("started_at", DateType()),
    ("ended_at", DateType()),
    ("monthly_fee", DecimalType(5, 2)),
    ("status", StringType()),
)

MEMBERSHIP_BENEFITS = _schema(
    ("benefit_id", StringType()),
    ("membership_id", StringType()),
    ("benefit_type", StringType()),
    ("used_at", TimestampNTZType()),
    ("order_id", StringType()),
)

EVENT_PRODUCTS = _schema(
    ("event_id", StringType()),
    ("product_id", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
)

# Raw table name -> declared schema; the first column of each is its key.
RAW_TABLES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "web_events": WEB_EVENTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "deliveries": DELIVERIES,
    "order_returns": ORDER_RETURNS,
    "memberships": MEMBERSHIPS,
    "membership_benefits": MEMBERSHIP_BENEFITS,
}

# Tables that only single reports read; the load and the checks leave them out.
# ``order_updates`` are orders sent again or late, ``customers_later`` the next full load.
DETAIL_TABLES = {"event_products": EVENT_PRODUCTS, "order_updates": SHOP_ORDERS, "customers_later": CUSTOMERS}

# Tables whose feed may deliver the same row more than once. A repeat is a
# full copy of the row, so keeping one row per key equals keeping one row per
# distinct row. The other tables arrive with a unique first column.
REPEATING_TABLES = ("web_events", "shop_orders", "order_items", "order_returns", "membership_benefits", "event_products")


def schema_of(table: str) -> StructType:
    return (RAW_TABLES | DETAIL_TABLES)[table]


def key_of(table: str) -> str:
    return schema_of(table).fieldNames()[0]
