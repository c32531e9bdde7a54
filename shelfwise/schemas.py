"""Declared schemas of the planning sources.

Business keys are text, quantities are whole units (bigint), money is decimal(18,2) in the
row's own currency, rates are decimal(9,4) percent, dates are dates and system times are UTC
timestamps.  Every source is read through these declarations, so a missing column fails the
load and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 4)
S, L, I, D, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCES: dict[str, T.StructType] = {
    "shops": _schema(
        ("shop_id", L), ("store_name", S), ("marketplace", S), ("country", S),
        ("store_status", S), ("bu_group", S), ("currency", S),
    ),
    "sku_master": _schema(
        ("sku_id", L), ("sku_no", S), ("sku_name", S), ("spu_no", S), ("brand_name", S),
        ("supplier_name", S), ("category_name", S), ("sku_type", S), ("purchase_price", MONEY),
        ("currency", S), ("stock_grade_json", S), ("safe_stock", L), ("delete_flag", I),
        ("updated_at", TS),
    ),
    "order_lines": _schema(
        ("line_id", L), ("platform_order_no", S), ("sales_date", D), ("sku_no", S),
        ("marketplace", S), ("store_name", S), ("country", S), ("currency", S),
        ("sales_qty", L), ("sales_amount", MONEY), ("created_at", TS),
    ),
    "order_profit": _schema(
        ("profit_id", L), ("platform_order_no", S), ("sku_no", S), ("marketplace", S),
        ("country", S), ("sales_income_gmv", MONEY), ("net_sales_amount", MONEY),
        ("purchase_cost_price", MONEY), ("gross_profit_amount", MONEY), ("gross_profit_rate", RATE),
        ("marketplace_profit", MONEY), ("marketplace_profit_rate", RATE), ("fulfillment_fee", MONEY),
        ("commission_fee", MONEY), ("advertising_fee", MONEY), ("created_at", TS),
    ),
    "stock_levels": _schema(
        ("stock_id", L), ("sku_no", S), ("physical_warehouse_name", S), ("inventory_qty", L),
        ("saleable_qty", L), ("unsellable_qty", L), ("in_transit_qty", L), ("po_qty", L),
        ("inventory_amount", MONEY), ("turn_stock_days", I), ("expected_sale_days", I),
        ("safe_stock_days", I), ("target_stock_days", I), ("max_stock_days", I), ("updated_at", TS),
    ),
    "aging_snapshots": _schema(
        ("snapshot_id", L), ("snapshot_date", D), ("sku_no", S), ("physical_warehouse_name", S),
        ("inventory_qty", L), ("up_90_qty", L), ("up_120_qty", L), ("up_180_qty", L),
        ("up_270_qty", L), ("up_365_qty", L),
    ),
    "inbound_shipments": _schema(
        ("shipment_id", L), ("shipping_order_no", S), ("sku_no", S), ("shipping_qty", L),
        ("shipping_date", D), ("eat_date", S), ("shipping_status", S),
        ("customs_clearance_status", S), ("shipping_method", S), ("warehouse_date", D),
        ("delay_days", I),
    ),
    "purchase_lines": _schema(
        ("po_line_id", L), ("po_order", S), ("sku_no", S), ("purchase_qty", L),
        ("purchase_amount", MONEY), ("po_status", S), ("supplier_name", S),
        ("supplier_delivery_date", D), ("production_cycle", I), ("production_capacity", L),
        ("supplier_moq", L), ("expected_delivery_date", D), ("actual_delivery_date", D),
    ),
    "promotion_plans": _schema(
        ("promo_id", L), ("sku_no", S), ("promotion_start_date", D), ("promotion_end_date", D),
        ("plan_discount_count", L), ("plan_discount_amount", MONEY), ("estimated_increment", MONEY),
    ),
    "marketplace_listings": _schema(
        ("listing_id", L), ("marketplace_sku_no", S), ("spu_no", S), ("asin_no", S),
        ("listing_url", S),
    ),
    "stock_history": _schema(
        ("history_id", L), ("stock_date", D), ("sku_no", S), ("physical_warehouse_name", S),
        ("inventory_qty", L), ("saleable_qty", L),
    ),
    "line_warehouses": _schema(("line_id", L), ("physical_warehouse_name", S)),
    "supplier_slots": _schema(
        ("slot_id", L), ("supplier_name", S), ("slot_date", D), ("available_qty", L), ("updated_at", TS),
    ),
    "forecast_uploads": _schema(
        ("upload_id", L), ("source_file", S), ("source_sheet", S), ("forecast_type", S),
        ("requested_batch_id", S), ("replace_existing", B), ("uploaded_at", TS),
        ("headers", T.ArrayType(S)),
    ),
    "forecast_rows": _schema(
        ("upload_id", L), ("row_no", I), ("cells", T.ArrayType(S)),
    ),
}

# Columns whose equal values mark re-delivered exact copies of one source row.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "order_lines": ("line_id",),
    "order_profit": ("profit_id",),
    "aging_snapshots": ("snapshot_id",),
    "forecast_rows": ("upload_id", "row_no"),
    "stock_history": ("history_id",),
}

# The ten planning sources, in the order reports list them.
PLANNING_TABLES = (
    "shops", "sku_master", "order_lines", "order_profit", "stock_levels", "aging_snapshots",
    "inbound_shipments", "purchase_lines", "promotion_plans", "marketplace_listings",
)
