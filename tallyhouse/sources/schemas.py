"""Explicit input schemas. Nothing is inferred, so schema drift in a file cannot change a column's type."""

# Invoice line fields as sent by the source, all strings.
SOURCE_FIELDS = (
    "invoice_line_no",
    "date",
    "store",
    "name",
    "address",
    "city",
    "zipcode",
    "county",
    "category_name",
    "vendor_no",
    "vendor_name",
    "itemno",
    "im_desc",
    "pack",
    "bottle_volume_ml",
    "state_bottle_cost",
    "state_bottle_retail",
    "sale_bottles",
    "sale_dollars",
    "sale_liters",
    "sale_gallons",
)
LINE_KEY = "invoice_line_no"

# Loader metadata columns. A lexicographically greater load id is a later load; the row id breaks ties.
LOAD_ID = "_dlt_load_id"
ROW_ID = "_dlt_id"
DELIVERY_ORDER = (LOAD_ID, ROW_ID)

RAW_COLUMNS = (*SOURCE_FIELDS, LOAD_ID, ROW_ID)

SOURCE_RECORD_SCHEMA = ", ".join(f"{name} string" for name in SOURCE_FIELDS)
SALES_RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
SOURCE_PAGES_SCHEMA = (
    "response_id bigint, feed_id bigint, month_start date, page_number int, fetched_at timestamp, "
    "http_status int, body string"
)
SOURCE_COUNTS_SCHEMA = (
    "feed_id bigint, month_start date, expected_rows bigint, checked_at timestamp"
)
STORE_SNAPSHOTS_SCHEMA = (
    "store_id string, batch_date date, store_name string, city string, county string"
)
VENDOR_MAPPING_SCHEMA = (
    "raw_vendor_name string, canonical_vendor_name string, notes string"
)
CATEGORY_MAPPING_SCHEMA = "raw_category_name string, canonical_category string, category_group string, spirit_type string"
DASHBOARD_SLICES_SCHEMA = "slice_id bigint, date_from date, date_to date, category_names array<string>, vendor_names array<string>"

INPUT_SCHEMAS = {
    "sales_raw": SALES_RAW_SCHEMA,
    "source_pages": SOURCE_PAGES_SCHEMA,
    "source_counts": SOURCE_COUNTS_SCHEMA,
    "store_snapshots": STORE_SNAPSHOTS_SCHEMA,
    "vendor_mapping": VENDOR_MAPPING_SCHEMA,
    "category_mapping": CATEGORY_MAPPING_SCHEMA,
    "vendor_mapping_next": VENDOR_MAPPING_SCHEMA,
    "category_mapping_next": CATEGORY_MAPPING_SCHEMA,
    "dashboard_slices": DASHBOARD_SLICES_SCHEMA,
}
