"""Schema definitions for the warehouse tables and their staging feeds."""

from __future__ import annotations

import re

from starmart.table import RUN_TIME, DatePartitioning, Field, HashPartitioning, Table

_CREATED_AT = Field("created_at", "timestamp", default=RUN_TIME)
_UPDATED_AT = Field("updated_at", "timestamp", default=RUN_TIME)
_INGEST_SEQ = Field("ingest_seq", "bigint", required=True)


def _key_field(name: str) -> Field:
    return Field(name, "bigint", required=True)


# Dimensions

DIM_DATE = Table(
    "dim_date",
    (
        _key_field("date_key"),
        Field("date", "date", required=True),
        Field("year", "int", required=True),
        Field("quarter", "int", required=True),
        Field("month", "int", required=True),
        Field("month_name", "string", 20, required=True),
        Field("week", "int", required=True),
        Field("day_of_month", "int", required=True),
        Field("day_of_week", "int", required=True),
        Field("day_name", "string", 20, required=True),
        Field("is_weekend", "boolean", required=True),
        Field("is_holiday", "boolean", default=False),
        Field("fiscal_year", "int", required=True),
        Field("fiscal_quarter", "int", required=True),
    ),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        _key_field("customer_key"),
        Field("customer_id", "string", 50, required=True),
        Field("name", "string", 200, required=True),
        Field("email", "string", 200),
        Field("phone", "string", 20),
        Field("segment", "string", 50),
        Field("lifetime_value", "decimal(15,2)", default=0),
        Field("acquisition_channel", "string", 50),
        Field("address_line1", "string", 200),
        Field("city", "string", 100),
        Field("state", "string", 50),
        Field("country", "string", 50),
        Field("postal_code", "string", 20),
        Field("effective_date", "date", required=True),
        Field("expiry_date", "date"),
        Field("is_current", "boolean", default=True),
        Field("version", "int", default=1),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    key="customer_key",
    ranged_by="customer_key",
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        _key_field("product_key"),
        Field("product_id", "string", 50, required=True),
        Field("sku", "string", 100, required=True),
        Field("name", "string", 300, required=True),
        Field("description", "string"),
        Field("category", "string", 100),
        Field("subcategory", "string", 100),
        Field("brand", "string", 100),
        Field("supplier", "string", 200),
        Field("unit_cost", "decimal(10,2)"),
        Field("unit_price", "decimal(10,2)"),
        Field("margin_percent", "decimal(5,2)"),
        Field("weight", "decimal(10,2)"),
        Field("dimensions", "string", 100),
        Field("is_active", "boolean", default=True),
        Field("launch_date", "date"),
        Field("discontinue_date", "date"),
        _CREATED_AT,
        _UPDATED_AT,
        Field("metadata", "string", hidden=True),
    ),
    key="product_key",
    ranged_by="product_key",
)

DIM_LOCATION = Table(
    "dim_location",
    (
        _key_field("location_key"),
        Field("location_id", "string", 50, required=True),
        Field("location_name", "string", 200, required=True),
        Field("location_type", "string", 50),
        Field("address_line1", "string", 200),
        Field("city", "string", 100),
        Field("state", "string", 50),
        Field("country", "string", 50),
        Field("postal_code", "string", 20),
        Field("latitude", "decimal(10,8)"),
        Field("longitude", "decimal(11,8)"),
        Field("region", "string", 100),
        Field("timezone", "string", 50),
        Field("is_active", "boolean", default=True),
        Field("opened_date", "date"),
        Field("closed_date", "date"),
        _CREATED_AT,
    ),
    key="location_key",
)

EMPLOYEES = Table(
    "employees",
    (_key_field("id"), Field("name", "string"), Field("manager_id", "bigint")),
)

# Facts

FACT_SALES = Table(
    "fact_sales",
    (
        _key_field("sales_key"),
        Field("transaction_id", "string", 100, required=True),
        _key_field("date_key"),
        _key_field("customer_key"),
        _key_field("product_key"),
        _key_field("location_key"),
        Field("quantity", "int", required=True),
        Field("unit_price", "decimal(10,2)", required=True),
        Field("discount_amount", "decimal(10,2)", default=0),
        Field("tax_amount", "decimal(10,2)", default=0),
        Field("total_amount", "decimal(12,2)", required=True),
        Field("cost_amount", "decimal(12,2)"),
        Field("profit_amount", "decimal(12,2)"),
        Field("order_number", "string", 100),
        Field("payment_method", "string", 50),
        Field("shipping_method", "string", 50),
        _CREATED_AT,
    ),
    key="sales_key",
    layout=DatePartitioning.monthly("date_key"),
    sort=("date_key", "customer_key", "product_key"),
    ranged_by="sales_key",
)

FACT_INVENTORY = Table(
    "fact_inventory",
    (
        _key_field("inventory_key"),
        _key_field("snapshot_date_key"),
        _key_field("product_key"),
        _key_field("location_key"),
        Field("quantity_on_hand", "int", required=True),
        Field("quantity_reserved", "int", default=0),
        Field(
            "quantity_available",
            "int",
            derived="bigint(quantity_on_hand) - quantity_reserved",
        ),
        Field("reorder_point", "int"),
        Field("reorder_quantity", "int"),
        Field("unit_cost", "decimal(10,2)"),
        Field(
            "inventory_value", "decimal(15,2)", derived="quantity_on_hand * unit_cost"
        ),
        Field("last_count_date", "date"),
        _CREATED_AT,
    ),
    key="inventory_key",
    layout=DatePartitioning.monthly("snapshot_date_key"),
    sort=("snapshot_date_key", "product_key", "location_key"),
)

_EVENT_DETAILS = (
    Field("event_type", "string", 50, required=True),
    Field("page_url", "string", 500),
    Field("referrer_url", "string", 500),
    Field("session_id", "string", 100),
    Field("device_type", "string", 50),
    Field("browser", "string", 50),
    Field("os", "string", 50),
    Field("duration_seconds", "int"),
    Field("scroll_depth_percent", "int"),
    Field("event_metadata", "string", is_json=True),
    Field("event_timestamp", "timestamp", required=True),
)

FACT_WEB_EVENTS = Table(
    "fact_web_events",
    (
        _key_field("event_key"),
        Field("event_id", "string", 100, required=True),
        _key_field("date_key"),
        Field("customer_key", "bigint"),
        *_EVENT_DETAILS,
        _CREATED_AT,
    ),
    key="event_key",
    layout=DatePartitioning.monthly("date_key"),
    sort=("event_timestamp",),
)

# Staging feeds. ingest_seq records the arrival order. Required columns are needed to load a row,
# but may still be null in the source files.

STG_SALES = Table(
    "stg_sales_raw",
    (
        _INGEST_SEQ,
        Field("transaction_id", "string", required=True),
        Field("order_date", "date", required=True),
        Field("customer_id", "string", required=True),
        Field("product_id", "string", required=True),
        Field("location_id", "string", required=True),
        Field("quantity", "int", required=True),
        Field("unit_price", "decimal(14,2)", required=True),
        Field("discount_amount", "decimal(14,2)"),
        Field("tax_amount", "decimal(14,2)"),
        Field("total_amount", "decimal(14,2)", required=True),
        Field("order_number", "string"),
        Field("payment_method", "string"),
    ),
)

STG_INVENTORY = Table(
    "stg_inventory_raw",
    (
        _INGEST_SEQ,
        Field("snapshot_date", "date", required=True),
        Field("product_id", "string", required=True),
        Field("location_id", "string", required=True),
        Field("quantity_on_hand", "int", required=True),
        Field("quantity_reserved", "int"),
        Field("reorder_point", "int"),
        Field("reorder_quantity", "int"),
        Field("unit_cost", "decimal(10,2)"),
        Field("last_count_date", "date"),
    ),
)

STG_WEB_EVENTS = Table(
    "stg_web_events",
    (
        _INGEST_SEQ,
        Field("event_id", "string", required=True),
        Field("customer_id", "string"),
        *_EVENT_DETAILS,
    ),
)

STG_CUSTOMER_CHANGES = Table(
    "stg_customer_changes",
    (
        _INGEST_SEQ,
        Field("customer_id", "string", required=True),
        Field("name", "string", required=True),
        Field("email", "string"),
        Field("segment", "string"),
        Field("city", "string"),
        Field("state", "string"),
    ),
)

STG_PRODUCT_UPDATES = Table(
    "stg_product_updates",
    (
        _INGEST_SEQ,
        Field("product_id", "string", required=True),
        Field("unit_cost", "decimal(10,2)"),
        Field("unit_price", "decimal(10,2)"),
        Field("is_active", "boolean"),
        Field("discontinue_date", "date"),
    ),
)


def _new_member_staging_table(name: str, dimension: Table) -> Table:
    """Define a staging table for new dimension members, omitting warehouse-populated columns and widening decimals."""
    source_fields = [
        f
        for f in dimension.fields
        if f.name != dimension.key and f.default is None and not f.hidden
    ]
    widened = (
        Field(
            f.name, re.sub(r"decimal\(\d+", "decimal(14", f.type), required=f.required
        )
        for f in source_fields
    )
    return Table(name, (_INGEST_SEQ, *widened))


STG_NEW_PRODUCTS = _new_member_staging_table("stg_new_products", DIM_PRODUCT)
STG_NEW_LOCATIONS = _new_member_staging_table("stg_new_locations", DIM_LOCATION)

# Derived tables

AGG_DAILY_SALES = Table(
    "agg_daily_sales",
    (
        _key_field("date_key"),
        _key_field("customer_key"),
        _key_field("product_key"),
        Field("total_quantity", "bigint"),
        Field("total_revenue", "decimal(22,2)"),
        Field("total_cost", "decimal(22,2)"),
        Field("total_profit", "decimal(22,2)"),
        Field("order_count", "bigint"),
        Field("avg_order_value", "decimal(16,6)"),
    ),
    layout=DatePartitioning.daily("date_key"),
    sort=("customer_key", "product_key"),
)

AGG_DAILY_BUYERS = Table(
    "agg_daily_buyers",
    (
        Field("date", "date", required=True),
        Field("line_count", "bigint"),
        Field("buyers", "binary"),
    ),
)

AGG_HOURLY_TRAFFIC = Table(
    "agg_hourly_traffic",
    (
        Field("hour_start", "timestamp", required=True),
        Field("event_type", "string", required=True),
        Field("event_count", "bigint"),
        Field("signed_in_events", "bigint"),
        Field("active_seconds", "bigint"),
        _key_field("date_key"),
    ),
    layout=DatePartitioning.monthly("date_key"),
    sort=("hour_start",),
)

CURRENT_STOCK = Table(
    "current_stock",
    (
        _key_field("product_key"),
        _key_field("location_key"),
        Field("snapshot_date", "date", required=True),
        Field("quantity_on_hand", "int", required=True),
        Field("quantity_available", "bigint"),
        Field("reorder_point", "int"),
        Field("stock_status", "string"),
        _INGEST_SEQ,
    ),
    layout=HashPartitioning("location_group", "location_key", 4096),
    sort=("location_key", "product_key"),
    ranged_by="product_key",
)

WEB_EVENT_ARCHIVE = Table(
    "web_event_archive",
    (*STG_WEB_EVENTS.fields, _key_field("date_key")),
    layout=DatePartitioning.monthly("date_key"),
    sort=("event_timestamp",),
)

MODEL_PARAMETERS = Table(
    "model_parameters",
    (
        Field("model", "string", required=True),
        Field("parameters", "string", required=True, is_json=True),
    ),
)

RECOMMENDATIONS = Table(
    "product_recommendations",
    (
        Field("customer_id", "string", required=True),
        Field("position", "int", required=True),
        _key_field("product_key"),
        Field("score", "double"),
    ),
)

# Deduplication indexes: previously loaded IDs, normalized for comparison. See `starmart.sources.ids`.

_ID_MATCH = Field("id_match", "string", required=True)

SALES_IDS = Table(
    "sales_ids", (_ID_MATCH, _key_field("sales_key"), _key_field("date_key"))
)
LOADED_EVENTS = Table("loaded_events", (_ID_MATCH,))
ARCHIVED_EVENTS = Table("archived_events", (_ID_MATCH,))
COUNTED_EVENTS = Table("counted_events", (_ID_MATCH,))

# Audit logs and job results

AUDIT_LOG = Table(
    "audit_log",
    (
        _key_field("audit_id"),
        Field("table_name", "string", 100, required=True),
        Field("operation", "string", 10, required=True),
        Field("record_id", "string", 100),
        Field("old_values", "string", is_json=True),
        Field("new_values", "string", is_json=True),
        Field("user_name", "string", 100),
        Field("timestamp", "timestamp", default=RUN_TIME),
        Field("customer_key", "bigint", hidden=True),
        Field("version", "int", hidden=True),
        Field("ingest_seq", "bigint", hidden=True),
    ),
    key="audit_id",
)

ETL_LOG = Table(
    "etl_log",
    (
        Field("process_name", "string", required=True),
        Field("start_time", "timestamp"),
        Field("end_time", "timestamp"),
        Field("rows_processed", "bigint"),
        Field("status", "string"),
    ),
)

CUSTOMER_CHANGE_LOG = Table(
    "customer_change_log",
    (
        _INGEST_SEQ,
        Field("customer_id", "string"),
        Field("status", "string", required=True),
        _CREATED_AT,
    ),
)

PRODUCT_UPDATE_LOG = Table(
    "product_update_log", (_INGEST_SEQ, _key_field("product_key"), _CREATED_AT)
)

MEMBER_LOG = Table(
    "member_log", (Field("table_name", "string", required=True), _INGEST_SEQ, _ID_MATCH)
)

ORPHAN_ROWS = Table(
    "orphan_rows",
    (
        Field("table_name", "string", required=True),
        Field("column_name", "string", required=True),
        Field("missing_value", "string", required=True),
        Field("row_id", "bigint"),
        Field("row", "string", is_json=True),
    ),
)

SALES_CHANGES = Table(
    "sales_changes",
    (
        Field("action", "string", required=True),
        *(
            field
            for field in FACT_SALES.fields
            if field.name not in ("shipping_method", "created_at")
        ),
        Field("old_quantity", "int"),
        Field("old_total", "decimal(12,2)"),
        Field("staged_rows", "bigint"),
        _INGEST_SEQ,
    ),
)

SALES_RESTATEMENTS = Table(
    "sales_restatements",
    (
        _key_field("sales_key"),
        Field("transaction_id", "string", required=True),
        Field("old_cost", "decimal(12,2)"),
        Field("old_profit", "decimal(12,2)"),
        Field("new_cost", "decimal(12,2)"),
        Field("new_profit", "decimal(12,2)"),
        Field("restated", "boolean", required=True),
    ),
)

VALID_SALES = Table(
    "valid_sales",
    (
        *STG_SALES.fields,
        Field("cost_amount", "decimal(12,2)"),
        Field("profit_amount", "decimal(12,2)"),
    ),
)


def _rejects_table(name: str, feed: Table) -> Table:
    return Table(name, (*feed.fields, Field("reason", "string", required=True)))


INVALID_SALES = _rejects_table("invalid_sales", STG_SALES)
QUARANTINED_SALES = _rejects_table("quarantined_sales", STG_SALES)
QUARANTINED_INVENTORY = _rejects_table("quarantined_inventory", STG_INVENTORY)
QUARANTINED_WEB_EVENTS = _rejects_table("quarantined_web_events", STG_WEB_EVENTS)
DECLINED_PRODUCTS = _rejects_table("declined_products", STG_NEW_PRODUCTS)
DECLINED_LOCATIONS = _rejects_table("declined_locations", STG_NEW_LOCATIONS)

STORED_TABLES = (
    DIM_DATE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_LOCATION,
    FACT_SALES,
    FACT_INVENTORY,
)
STAR_SCHEMA = (*STORED_TABLES, FACT_WEB_EVENTS, AUDIT_LOG)
FEEDS = (
    STG_SALES,
    STG_INVENTORY,
    STG_WEB_EVENTS,
    STG_CUSTOMER_CHANGES,
    STG_PRODUCT_UPDATES,
)
INPUT_TABLES = (*STORED_TABLES, *FEEDS, STG_NEW_PRODUCTS, STG_NEW_LOCATIONS, EMPLOYEES)
DERIVED_TABLES = (
    AGG_DAILY_SALES,
    AGG_DAILY_BUYERS,
    AGG_HOURLY_TRAFFIC,
    CURRENT_STOCK,
    WEB_EVENT_ARCHIVE,
    MODEL_PARAMETERS,
    RECOMMENDATIONS,
)
ID_TABLES = (SALES_IDS, LOADED_EVENTS, ARCHIVED_EVENTS, COUNTED_EVENTS)
JOB_RECORD_TABLES = (
    ETL_LOG,
    CUSTOMER_CHANGE_LOG,
    PRODUCT_UPDATE_LOG,
    MEMBER_LOG,
    ORPHAN_ROWS,
    SALES_CHANGES,
    SALES_RESTATEMENTS,
    VALID_SALES,
    INVALID_SALES,
    QUARANTINED_SALES,
    QUARANTINED_INVENTORY,
    QUARANTINED_WEB_EVENTS,
    DECLINED_PRODUCTS,
    DECLINED_LOCATIONS,
)
TABLES = {
    table.name: table
    for table in (
        *STAR_SCHEMA,
        *INPUT_TABLES,
        *DERIVED_TABLES,
        *ID_TABLES,
        *JOB_RECORD_TABLES,
    )
}
