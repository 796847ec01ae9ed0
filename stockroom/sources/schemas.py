"""Declared schemas of the inventory tables.

Tables are read with these schemas rather than inferred ones, so that a file
with different column names or types is caught instead of silently coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_MATERIALS = T.StructType(
    [
        T.StructField("material_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("current_stock", T.DoubleType()),
        T.StructField("reorder_level", T.DoubleType()),
        T.StructField("max_stock", T.DoubleType()),
        T.StructField("unit_cost", T.DoubleType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("warehouse", T.StringType()),
    ]
)

SUPPLIERS = T.StructType(
    [
        T.StructField("supplier_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("avg_lead_days", T.LongType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

PURCHASE_ORDERS = T.StructType(
    [
        T.StructField("po_id", T.StringType()),
        T.StructField("material_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("expected_date", T.DateType()),
        T.StructField("actual_delivery", T.DateType()),
        T.StructField("qty_ordered", T.DoubleType()),
        T.StructField("qty_received", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

CONSUMPTION_LOG = T.StructType(
    [
        T.StructField("log_date", T.DateType()),
        T.StructField("material_id", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("qty_consumed", T.DoubleType()),
    ]
)

PO_STATUS_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("po_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("qty_received", T.DoubleType()),
        T.StructField("actual_delivery", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

GOODS_RECEIPTS = T.StructType(
    [
        T.StructField("receipt_id", T.LongType()),
        T.StructField("po_id", T.StringType()),
        T.StructField("receipt_date", T.DateType()),
        T.StructField("qty", T.DoubleType()),
    ]
)

STOCK_HISTORY = T.StructType(
    [
        T.StructField("material_id", T.StringType()),
        T.StructField("stock_date", T.DateType()),
        T.StructField("stock_qty", T.DoubleType()),
    ]
)

PRICE_HISTORY = T.StructType(
    [
        T.StructField("price_id", T.LongType()),
        T.StructField("material_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

# The four inventory tables, then the status feed and the stock movements.
INVENTORY_TABLES = ("raw_materials", "suppliers", "purchase_orders", "consumption_log")

SCHEMAS: dict[str, T.StructType] = {
    "raw_materials": RAW_MATERIALS,
    "suppliers": SUPPLIERS,
    "purchase_orders": PURCHASE_ORDERS,
    "consumption_log": CONSUMPTION_LOG,
    "po_status_updates": PO_STATUS_UPDATES,
    "goods_receipts": GOODS_RECEIPTS,
    "stock_history": STOCK_HISTORY,
    "price_history": PRICE_HISTORY,
}


def same_columns(actual: T.StructType, declared: T.StructType) -> bool:
    """True when both schemas have the same column names with the same types.

    Parquet matches columns by name, so order is not compared; nullability is
    ignored because Parquet writers differ in what they declare.
    """
    found = {f.name: f.dataType for f in actual.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    return found == wanted
