"""Declared schemas of the warehouse tables. Tables are read with these, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
FEED_TEXT_COLUMNS = [f"col{i}" for i in range(1, 18)]

PICK_FEED = _struct(
    ("line_id", LongType()),
    *[(c, S) for c in FEED_TEXT_COLUMNS],
    ("source_file", S),
    ("landed_at", TimestampNTZType()),
)

PRODUCTS = _struct(
    ("product_code", S), ("product_name", S), ("weight_g", DecimalType(18, 3)),
    ("width", DecimalType(18, 2)), ("length", DecimalType(18, 2)), ("height", DecimalType(18, 2)),
    ("barcode", S), ("qty_small", IntegerType()), ("qty_large", IntegerType()),
    ("category", S), ("default_bin", S), ("po_group", IntegerType()),
    ("updated_at", TimestampNTZType()),
)

ROUTES = _struct(("store_id", S), ("store_type", S), ("delivery_mode", S), ("route_no", S))

SLOTS = _struct(("slot", S), ("product_code", S), ("aisle", S))

PICK_LOCATIONS = _struct(("product_code", S), ("loc", S), ("zone", IntegerType()))

PLANNED_PICKS = _struct(
    ("line_id", LongType()), ("work_date", DateType()), ("product_code", S), ("batch_no", S),
    ("store_id", S), ("pick_qty", IntegerType()), ("size_note", S),
)

RECEIPT_PAYLOADS = _struct(
    ("payload_id", LongType()), ("warehouse_code", S), ("received_at", TimestampNTZType()),
    ("body", S),
)

PICK_HISTORY = _struct(
    ("line_id", LongType()), ("work_date", S), ("shift_no", S), ("shift_name", S),
    ("route_no", S), ("tote_id", S), ("tote_label", S), ("no_in_tote", IntegerType()),
    ("store_id", S), ("store_name", S), ("delivery_date", S), ("short_no", S), ("bin_loc", S),
    ("product_code", S), ("product_name", S), ("barcode", S), ("product_size", S),
    ("size_note", S), ("category", S), ("unit_weight_kg", DecimalType(19, 4)),
    ("unit_volume", DecimalType(18, 7)), ("width", DecimalType(18, 2)),
    ("length", DecimalType(18, 2)), ("height", DecimalType(18, 2)), ("pick_qty", IntegerType()),
    ("status", IntegerType()), ("modified_at", TimestampNTZType()),
)

CATALOG_ENTRIES = _struct(
    ("id", IntegerType()), ("name", S), ("origin", S), ("price", DecimalType(10, 2)),
    ("image_url", S), ("created_at", TimestampNTZType()),
)

CATALOG_SUBMISSIONS = _struct(
    ("request_id", LongType()), ("name", S), ("origin", S), ("price", S), ("image_url", S),
    ("submitted_at", TimestampNTZType()),
)

# The archive columns kept by the append job.
ARCHIVE_ROWS = _struct(
    ("line_id", LongType()), ("work_date", S), ("tote_id", S), ("product_code", S), ("store_id", S),
    ("pick_qty", IntegerType()),
)

TABLES = {
    "pick_feed": PICK_FEED,
    "products": PRODUCTS,
    "routes": ROUTES,
    "slots": SLOTS,
    "pick_locations": PICK_LOCATIONS,
    "planned_picks": PLANNED_PICKS,
    "receipt_payloads": RECEIPT_PAYLOADS,
    "pick_history": PICK_HISTORY,
    "catalog_entries": CATALOG_ENTRIES,
    "catalog_submissions": CATALOG_SUBMISSIONS,
}

# The 16 text fields of one element of a receipt payload's detail array:
# (JSON key, column name). Keys match case-sensitively.
RECEIPT_DETAIL_KEYS = [
    ("DeliveryDate", "delivery_date"),
    ("BatchNo", "batch_no"),
    ("POGroup", "po_group"),
    ("ProductCode", "product_code"),
    ("ProductName", "product_name"),
    ("SupplierCode", "supplier_code"),
    ("SupplierName", "supplier_name"),
    ("StoreID", "store_id"),
    ("StoreName", "store_name"),
    ("OrderQty", "order_qty"),
    ("ReceiveQTY", "receive_qty"),
    ("SupNotShip", "sup_not_ship"),
    ("NotPick", "not_pick"),
    ("NotReceive", "not_receive"),
    ("WhNotShip", "wh_not_ship"),
    ("WarehouseCode", "warehouse_code"),
]
