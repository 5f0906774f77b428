"""Declared schemas and rules of the marketplace tables.

One specification drives reading (explicit ``StructType``, never inference),
defaults for omitted columns and every data-quality rule.  The files on disk do
not enforce any of these rules; :mod:`bazaar.operators.quality` checks them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(14, 2)
SUM_AMOUNT = T.DecimalType(24, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(
        ("category_id", T.LongType()),
        ("parent_id", T.LongType()),
        ("level", T.IntegerType()),
        ("name", T.StringType()),
        ("description", T.StringType()),
        ("path", T.StringType()),
        ("is_active", T.BooleanType()),
        ("created_at", TS),
        ("updated_at", TS),
        ("updated_by", T.StringType()),
    ),
    "members": _schema(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("dni", T.StringType()),
        ("gender", T.StringType()),
        ("email", T.StringType()),
        ("birth_date", T.DateType()),
        ("created_at", TS),
        ("updated_at", TS),
        ("updated_by", T.StringType()),
        ("deleted_at", TS),
    ),
    "addresses": _schema(
        ("address_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("street", T.StringType()),
        ("number", T.StringType()),
        ("apartment", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("country", T.StringType()),
        ("zip_code", T.StringType()),
        ("is_primary", T.BooleanType()),
        ("created_at", TS),
        ("updated_at", TS),
        ("updated_by", T.StringType()),
        ("deleted_at", TS),
    ),
    "phones": _schema(
        ("phone_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("phone_number", T.StringType()),
        ("country_code", T.StringType()),
        ("area_code", T.StringType()),
        ("type", T.StringType()),
        ("is_primary", T.BooleanType()),
        ("created_at", TS),
        ("updated_at", TS),
        ("updated_by", T.StringType()),
        ("deleted_at", TS),
    ),
    "listings": _schema(
        ("item_id", T.LongType()),
        ("seller_id", T.LongType()),
        ("category_id", T.LongType()),
        ("title", T.StringType()),
        ("description", T.StringType()),
        ("price", MONEY),
        ("currency", T.StringType()),
        ("stock_quantity", T.IntegerType()),
        ("status", T.StringType()),
        ("published_at", T.DateType()),
        ("end_date", T.DateType()),
        ("created_at", TS),
        ("updated_at", TS),
        ("updated_by", T.StringType()),
        ("deleted_at", TS),
    ),
    "purchases": _schema(
        ("order_id", T.LongType()),
        ("order_number", T.StringType()),
        ("buyer_id", T.LongType()),
        ("seller_id", T.LongType()),
        ("item_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("discount", MONEY),
        ("taxes", MONEY),
        ("shipping_cost", MONEY),
        ("currency", T.StringType()),
        ("status", T.StringType()),
        ("payment_status", T.StringType()),
        ("shipping_status", T.StringType()),
        ("payment_method", T.StringType()),
        ("delivered_at", TS),
        ("created_at", TS),
        ("updated_at", TS),
        ("updated_by", T.StringType()),
    ),
    "purchase_requests": _schema(
        ("request_id", T.LongType()),
        ("received_at", TS),
        ("order_number", T.StringType()),
        ("buyer_id", T.LongType()),
        ("seller_id", T.LongType()),
        ("item_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("currency", T.StringType()),
        ("discount", MONEY),
        ("taxes", MONEY),
        ("shipping_cost", MONEY),
        ("payment_method", T.StringType()),
        ("created_at", TS),
    ),
    "listing_changes": _schema(
        ("change_id", T.LongType()),
        ("item_id", T.LongType()),
        ("changed_at", TS),
        ("title", T.StringType()),
        ("price", MONEY),
        ("currency", T.StringType()),
        ("stock_quantity", T.IntegerType()),
        ("status", T.StringType()),
        ("end_date", T.DateType()),
        ("deleted_at", TS),
        ("updated_by", T.StringType()),
    ),
    "listing_snapshots": _schema(
        ("snapshot_id", T.LongType()),
        ("item_id", T.LongType()),
        ("snapshot_date", T.DateType()),
        ("price", MONEY),
        ("status", T.StringType()),
        ("currency", T.StringType()),
        ("created_at", TS),
    ),
}

# The seven tables that carry declared rules, in declaration order.
RULE_TABLES = [
    "members",
    "addresses",
    "phones",
    "categories",
    "listings",
    "purchases",
    "listing_snapshots",
]

# Each table's row id: its first column.
ROW_ID = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Columns declared NOT NULL.
REQUIRED = {
    "members": ["customer_id", "first_name", "last_name", "dni", "gender", "email", "birth_date"],
    "addresses": ["address_id", "customer_id", "street", "number", "city", "country"],
    "phones": ["phone_id", "customer_id", "phone_number", "country_code"],
    "categories": ["category_id", "name", "description"],
    "listings": ["item_id", "seller_id", "category_id", "title", "price", "currency"],
    "purchases": [
        "order_id",
        "order_number",
        "buyer_id",
        "seller_id",
        "item_id",
        "quantity",
        "unit_price",
        "currency",
    ],
    "listing_snapshots": ["snapshot_id", "item_id", "snapshot_date", "price", "status", "currency"],
}

# Declared VARCHAR(n) maxima, in characters after trailing spaces are removed.
MAX_LENGTH = {
    "members": {
        "first_name": 50,
        "last_name": 50,
        "dni": 10,
        "gender": 10,
        "email": 254,
        "updated_by": 50,
    },
    "addresses": {
        "street": 30,
        "number": 20,
        "apartment": 20,
        "city": 30,
        "state": 50,
        "country": 30,
        "zip_code": 10,
    },
    "phones": {"phone_number": 20, "country_code": 5, "area_code": 5, "type": 20},
    "categories": {"name": 60, "description": 255, "path": 500},
    "listings": {"title": 255, "currency": 3, "status": 20},
    "purchases": {
        "order_number": 20,
        "currency": 3,
        "status": 20,
        "payment_status": 20,
        "shipping_status": 20,
        "payment_method": 20,
    },
    "listing_snapshots": {"status": 20, "currency": 3},
}

# Whole-value patterns (Java regex; \z anchors at the very end, so a trailing
# newline fails): national id, email, postal code and phone number.
FORMATS = {
    "members": {
        "dni": r"^[0-9]{7,8}\z",
        "email": r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z",
    },
    "addresses": {"zip_code": r"^[0-9]{4,10}\z"},
    "phones": {"phone_number": r"^[0-9]{8,15}\z"},
}

# Enumerations, compared exactly.
ITEM_STATUSES = ["DRAFT", "ACTIVE", "INACTIVE", "SOLD_OUT", "DELETED"]
ORDER_STATUSES = [
    "CREATED",
    "PENDING",
    "PROCESSING",
    "SHIPPED",
    "DELIVERED",
    "RETURNED",
    "CANCELLED",
    "COMPLETED",
]
PAYMENT_STATUSES = ["PENDING", "PROCESSING", "PAID", "FAILED", "REFUNDED"]
SHIPPING_STATUSES = ["PENDING", "PREPARING", "IN_TRANSIT", "DELIVERED", "CANCELLED", "RETURNED"]
PAYMENT_METHODS = ["CREDIT_CARD", "DEBIT_CARD", "TRANSFER"]
# The snapshot keeps the legacy SOLD value and also accepts the listings' SOLD_OUT.
SNAPSHOT_STATUSES = ["DRAFT", "ACTIVE", "INACTIVE", "SOLD", "SOLD_OUT", "DELETED"]

DOMAINS = {
    "members": {"gender": ["M", "F", "OTHER"]},
    "phones": {"type": ["MOBILE", "HOME", "WORK"]},
    "listings": {"status": ITEM_STATUSES},
    "purchases": {
        "status": ORDER_STATUSES,
        "payment_status": PAYMENT_STATUSES,
        "shipping_status": SHIPPING_STATUSES,
        "payment_method": PAYMENT_METHODS,
    },
    "listing_snapshots": {"status": SNAPSHOT_STATUSES},
}

# Lower bounds: (column, bound, strict).
RANGES = {
    "categories": [("level", 0, False)],
    "listings": [("price", 0, False), ("stock_quantity", 0, False)],
    "purchases": [("quantity", 0, True), ("unit_price", 0, False)],
    "listing_snapshots": [("price", 0, False)],
}

# Primary and unique keys: (table, key columns).
UNIQUE_KEYS = [
    ("members", ["customer_id"]),
    ("members", ["email"]),
    ("members", ["dni"]),
    ("addresses", ["address_id"]),
    ("phones", ["phone_id"]),
    ("phones", ["customer_id", "phone_number"]),
    ("categories", ["category_id"]),
    ("categories", ["name"]),
    ("listings", ["item_id"]),
    ("purchases", ["order_id"]),
    ("purchases", ["order_number"]),
    ("listing_snapshots", ["snapshot_id"]),
    ("listing_snapshots", ["item_id", "snapshot_date"]),
]

# Foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("addresses", "customer_id", "members", "customer_id"),
    ("phones", "customer_id", "members", "customer_id"),
    ("categories", "parent_id", "categories", "category_id"),
    ("listings", "seller_id", "members", "customer_id"),
    ("listings", "category_id", "categories", "category_id"),
    ("purchases", "buyer_id", "members", "customer_id"),
    ("purchases", "seller_id", "members", "customer_id"),
    ("purchases", "item_id", "listings", "item_id"),
    ("listing_snapshots", "item_id", "listings", "item_id"),
]

# Declared column defaults.  "now" is the run timestamp.
DEFAULTS = {
    "listings": {
        "stock_quantity": 0,
        "status": "DRAFT",
        "created_at": "now",
        "updated_at": "now",
    },
    "purchases": {
        "discount": 0,
        "taxes": 0,
        "shipping_cost": 0,
        "status": "CREATED",
        "payment_status": "PENDING",
        "shipping_status": "PENDING",
        "payment_method": "CREDIT_CARD",
        "created_at": "now",
        "updated_at": "now",
    },
    "listing_snapshots": {"created_at": "now"},
    "members": {"created_at": "now", "updated_at": "now"},
    "addresses": {"is_primary": False, "created_at": "now", "updated_at": "now"},
    "phones": {"is_primary": False, "created_at": "now", "updated_at": "now"},
    "categories": {"level": 0, "is_active": True, "created_at": "now", "updated_at": "now"},
}
