"""Explicit schemas for the order system's extracts and change logs. Schema inference is never used."""

_SUPPLIER_COLUMNS = """
    company string, first_name string, last_name string, job_title string, country_region string,
    state_province string, city string, business_phone string, fax_number string, web_page string"""

_PRODUCT_COLUMNS = """
    product_name string, category string, quantity_per_unit string, list_price decimal(10,2), reorder_level int,
    discontinued int, supplier_ids string, units_in_stock int, units_on_order int"""

_CUSTOMER_COLUMNS = """
    company string, first_name string, last_name string, job_title string, country_region string,
    state_province string, city string, zip_postal_code string, business_phone string, fax_number string"""

_EMPLOYEE_COLUMNS = """
    first_name string, last_name string, job_title string, city string, country_region string,
    reports_to_id bigint"""

_SHIPPER_COLUMNS = "company string, business_phone string"

_ORDER_COLUMNS = """
    customer_id bigint, employee_id bigint, shipper_id bigint, order_date timestamp_ntz,
    shipped_date timestamp_ntz, shipping_fee decimal(10,2), required_date date"""

ORDER_DETAIL_COLUMNS = "order_id bigint, product_id bigint, unit_price decimal(10,2), quantity int, discount decimal(5,4)"

_ID_COLUMN = "id bigint NOT NULL"
_RECEIVED_AT_COLUMN = "received_at timestamp_ntz NOT NULL"
_CHANGE_COLUMNS = (
    f"change_id bigint NOT NULL, {_ID_COLUMN}, changed_at timestamp_ntz NOT NULL"
)

# One row per id.
EXTRACT_SCHEMAS = {
    "src_suppliers": f"{_ID_COLUMN}, {_SUPPLIER_COLUMNS}",
    "src_products": f"{_ID_COLUMN}, {_PRODUCT_COLUMNS}",
    "src_customers": f"{_ID_COLUMN}, {_CUSTOMER_COLUMNS}",
    "src_employees": f"{_ID_COLUMN}, {_EMPLOYEE_COLUMNS}",
    "src_shippers": f"{_ID_COLUMN}, {_SHIPPER_COLUMNS}",
    "src_orders": f"{_ID_COLUMN}, {_ORDER_COLUMNS}, {_RECEIVED_AT_COLUMN}",
    "src_order_details": f"{_ID_COLUMN}, {ORDER_DETAIL_COLUMNS}, {_RECEIVED_AT_COLUMN}",
}

# Each CDC record is a full after-image of one extract row. Records may arrive late or be duplicated.
CHANGE_LOG_SCHEMAS = {
    "src_supplier_changes": f"{_CHANGE_COLUMNS}, {_SUPPLIER_COLUMNS}",
    "src_product_changes": f"{_CHANGE_COLUMNS}, {_PRODUCT_COLUMNS}",
    "src_customer_changes": f"{_CHANGE_COLUMNS}, {_CUSTOMER_COLUMNS}",
    "src_employee_changes": f"{_CHANGE_COLUMNS}, {_EMPLOYEE_COLUMNS}",
    "src_shipper_changes": f"{_CHANGE_COLUMNS}, {_SHIPPER_COLUMNS}",
    "src_order_changes": f"{_CHANGE_COLUMNS}, {_ORDER_COLUMNS}, deleted boolean NOT NULL",
}

SOURCE_SCHEMAS = EXTRACT_SCHEMAS | CHANGE_LOG_SCHEMAS
