"""Table definitions for the star schema: six dimensions and one fact table at order line grain.

Each table starts with its primary key, followed by its natural key. Parquet does not enforce key, length or NOT NULL
constraints; :mod:`spendmart.quality` checks them instead.
"""

from pyspark.sql import functions as F

from spendmart.functions.money import LINE_AMOUNT_TYPE, gross_amount, net_amount
from spendmart.storage.scratch import COMPACT_PARQUET_OPTIONS
from spendmart.storage.table import TableSpec


def _dimension_spec(entity: str, attributes: str) -> TableSpec:
    """Build a dimension spec with a surrogate key, source id, and timestamps of each row's first and latest load."""
    columns = f"""{entity}_key bigint, {entity}_id bigint, {attributes},
        created_at timestamp_ntz, updated_at timestamp_ntz"""
    return TableSpec(
        f"dim_{entity}", columns, key=[f"{entity}_id"], counter=f"{entity}_key"
    )


SUPPLIER_ATTRIBUTES = """
    company_name string, contact_name string, contact_title string, country string, region string, city string,
    phone string, fax string, home_page string"""

DIM_SUPPLIER = _dimension_spec("supplier", SUPPLIER_ATTRIBUTES)

DIM_PRODUCT = _dimension_spec(
    "product",
    """product_name string, category_id int, category_name string, category_description string,
    quantity_per_unit string, unit_price decimal(10,2), units_in_stock int, units_on_order int, reorder_level int,
    discontinued int, supplier_key bigint""",
)

DIM_CUSTOMER = _dimension_spec(
    "customer",
    """company_name string, contact_name string, contact_title string, country string, region string, city string,
    postal_code string, phone string, fax string""",
)

DIM_EMPLOYEE = _dimension_spec(
    "employee",
    """full_name string, title string, title_of_courtesy string, hire_date date, city string, country string,
    reports_to_id bigint""",
)

DIM_SHIPPER = _dimension_spec("shipper", "company_name string, phone string")

DIM_DATE = TableSpec(
    "dim_date",
    """date_key int, full_date date, year int, quarter int, month_num int, month_name string, week_of_year int,
    day_of_week int, day_name string, is_weekend int, fiscal_year int, fiscal_quarter int""",
    key=["date_key"],
)

# Data skipping replaces indexes: date filters prune year partitions and files, while supplier, product and customer
# filters skip row groups and pages using the sort order and Bloom filters.
_LOOKUP_KEYS = ("supplier_key", "product_key", "customer_key")
_BLOOM_FILTERS = {f"parquet.bloom.filter.enabled#{key}": "true" for key in _LOOKUP_KEYS}

# "freight" is the order-level fee, repeated on each line. Required dates may fall outside the date dimension, so
# "required_date_key" stays null and the date itself is stored. Only incremental loads populate the batch columns.
FACT_ORDER_LINES = TableSpec(
    "fact_order_lines",
    """order_line_key bigint, line_id bigint, order_id bigint, product_key bigint, customer_key bigint,
    employee_key bigint, supplier_key bigint, shipper_key bigint, order_date_key int, required_date_key int,
    shipped_date_key int, order_id_dd bigint, unit_price decimal(10,2), quantity int, discount decimal(5,4),
    gross_amount decimal(12,2), net_amount decimal(12,2), freight decimal(10,2), required_date date,
    arrived_in_batch int, loaded_in_batch int, order_year int""",
    key=["line_id"],
    counter="order_line_key",
    partition_by=["order_year"],
    cluster_by=["order_date_key"],
    sort_by=["order_date_key", "supplier_key", "product_key"],
    options={"parquet.bloom.filter.adaptive.enabled": "true"}
    | _BLOOM_FILTERS
    | COMPACT_PARQUET_OPTIONS,
    derived=lambda: {
        "order_id_dd": F.col("order_id"),
        "gross_amount": gross_amount(LINE_AMOUNT_TYPE),
        "net_amount": net_amount(LINE_AMOUNT_TYPE),
    },
)

DIMENSION_TABLES = (
    DIM_SUPPLIER,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_SHIPPER,
    DIM_DATE,
)
STAR_TABLES = (*DIMENSION_TABLES, FACT_ORDER_LINES)
