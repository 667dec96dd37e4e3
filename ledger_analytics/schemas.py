"""Canonical schemas of the ledger tables and change feeds.

Money is ``decimal(10,2)``, quantities ``decimal(10,1)`` and every timestamp is
``timestamp_ntz`` holding UTC.  Keys are 64-bit and opaque.
"""

from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
QTY = T.DecimalType(10, 1)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _schema(("id", T.LongType()), ("username", T.StringType()),
                ("full_name", T.StringType()), ("role", T.StringType()),
                ("address", T.StringType()), ("phone", T.StringType()),
                ("is_active", T.BooleanType()), ("created_at", TS), ("updated_at", TS))

SERVICES = _schema(("id", T.LongType()), ("name", T.StringType()),
                   ("description", T.StringType()), ("base_price", MONEY),
                   ("is_active", T.BooleanType()), ("created_at", TS), ("updated_at", TS))

CUSTOMERS = _schema(("id", T.LongType()), ("name", T.StringType()),
                    ("phone", T.StringType()), ("address", T.StringType()),
                    ("created_at", TS))

SALES = _schema(("id", T.LongType()), ("customer_id", T.LongType()),
                ("staff_id", T.LongType()), ("total_amount", MONEY),
                ("payment_status", T.StringType()), ("payment_date", TS),
                ("payment_method", T.StringType()), ("created_at", TS), ("updated_at", TS))

SALE_ITEMS = _schema(("id", T.LongType()), ("sale_id", T.LongType()),
                     ("service_id", T.LongType()), ("item_type", T.StringType()),
                     ("quantity", QTY), ("total_pieces", T.IntegerType()),
                     ("unit_price", MONEY), ("subtotal", MONEY),
                     ("description", T.StringType()))

PRICELIST_DOCS = _schema(("id", T.IntegerType()), ("data", T.StringType()),
                         ("updated_at", TS))

# Table name in storage -> canonical schema.
LEDGER_TABLES = {
    "staff_users": USERS,
    "service_catalog": SERVICES,
    "customers": CUSTOMERS,
    "sale_headers": SALES,
    "sale_items": SALE_ITEMS,
    "pricelist_docs": PRICELIST_DOCS,
}

ORDER_FEED = _schema(("seq", T.LongType()), ("event_ts", TS),
                     ("staff_id", T.LongType()), ("body", T.StringType()))

PAYMENT_UPDATES = _schema(("seq", T.LongType()), ("event_ts", TS),
                          ("sale_id", T.LongType()), ("payment_status", T.StringType()),
                          ("payment_method", T.StringType()))

ITEM_EDITS = _schema(("seq", T.LongType()), ("event_ts", TS), ("item_id", T.LongType()),
                     ("actor_id", T.LongType()), ("actor_role", T.StringType()),
                     ("has_description", T.BooleanType()), ("description", T.StringType()))

STAFF_CHANGES = _schema(("seq", T.LongType()), ("event_ts", TS), ("op", T.StringType()),
                        ("id", T.LongType()), ("actor_id", T.LongType()),
                        ("actor_role", T.StringType()), ("username", T.StringType()),
                        ("full_name", T.StringType()), ("role", T.StringType()),
                        ("has_address", T.BooleanType()), ("address", T.StringType()),
                        ("has_phone", T.BooleanType()), ("phone", T.StringType()))

SERVICE_CHANGES = _schema(("seq", T.LongType()), ("event_ts", TS), ("op", T.StringType()),
                          ("id", T.LongType()), ("name", T.StringType()),
                          ("description", T.StringType()), ("base_price", MONEY))

PRICELIST_CHANGES = _schema(("seq", T.LongType()), ("event_ts", TS), ("op", T.StringType()),
                            ("section", T.StringType()), ("position", T.IntegerType()),
                            ("field", T.StringType()), ("value", T.StringType()))

FEED_TABLES = {
    "order_feed": ORDER_FEED,
    "payment_updates": PAYMENT_UPDATES,
    "item_edits": ITEM_EDITS,
    "staff_changes": STAFF_CHANGES,
    "service_changes": SERVICE_CHANGES,
    "pricelist_changes": PRICELIST_CHANGES,
}
