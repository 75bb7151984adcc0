"""Pre-load checks on the source tables. Each check scans a table once for all of its rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions.text import FULL_NAME
from spendmart.operators.changes import get_latest_images
from spendmart.operators.frames import union_all
from spendmart.sources.tables import Sources
from spendmart.warehouse.dimensions import CUSTOMER, EMPLOYEE, SUPPLIER, Dimension

# Source columns that feed a required warehouse column.
REQUIRED_COLUMNS = {
    "src_suppliers": ("company",),
    "src_products": ("product_name",),
    "src_customers": ("company",),
    "src_employees": ("first_name", "last_name"),
    "src_shippers": ("company",),
    "src_orders": ("customer_id", "employee_id", "shipper_id", "order_date"),
    "src_order_details": (
        "order_id",
        "product_id",
        "unit_price",
        "quantity",
        "discount",
    ),
}

# Maximum character length of the warehouse column that each source column feeds. "name" is the full name.
_PERSON_MAX_LENGTHS = {"name": 100, "job_title": 50, "country_region": 50, "city": 50}
_COMPANY_MAX_LENGTHS = _PERSON_MAX_LENGTHS | {
    "company": 100,
    "state_province": 50,
    "business_phone": 30,
    "fax_number": 30,
}
MAX_LENGTHS = {
    "src_suppliers": _COMPANY_MAX_LENGTHS | {"web_page": 255},
    "src_products": {"product_name": 100, "category": 50, "quantity_per_unit": 50},
    "src_customers": _COMPANY_MAX_LENGTHS | {"zip_postal_code": 20},
    "src_employees": _PERSON_MAX_LENGTHS,
    "src_shippers": {"company": 50, "business_phone": 30},
}

# Inclusive (min, max) bounds for numeric columns.
VALID_RANGES = {
    "src_products": {"discontinued": (0, 1)},
    "src_order_details": {"quantity": (-32768, 32767), "discount": (0, 1)},
}

# The parent table that each foreign key column references.
SOURCE_FOREIGN_KEYS = {
    "src_order_details": {"order_id": "src_orders", "product_id": "src_products"},
    "src_orders": {
        "customer_id": "src_customers",
        "employee_id": "src_employees",
        "shipper_id": "src_shippers",
    },
}


def missing_values(sources: Sources) -> DataFrame:
    """Return the null count and lowest failing id for each required column. Empty strings don't count as null."""

    def check_table(table: str, columns: tuple[str, ...]) -> DataFrame:
        result_structs = ", ".join(
            f"""struct('{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
            count_if({column} IS NULL) AS null_rows, min(if({column} IS NULL, id, NULL)) AS first_null_id)"""
            for column in columns
        )
        return (
            sources.table(table)
            .selectExpr(f"array({result_structs}) AS results")
            .select(F.inline("results"))
        )

    results = union_all(
        check_table(table, columns) for table, columns in REQUIRED_COLUMNS.items()
    )
    return results.withColumn("passed", F.col("null_rows") == 0)


def values_out_of_bounds(sources: Sources) -> DataFrame:
    """Return every length or range violation, with the offending length or value as ``measured``. Nulls pass."""

    def value_if_out_of_range(
        value_expr: str, min_value: int, max_value: int
    ) -> Column:
        return F.expr(
            f"if({value_expr} BETWEEN {min_value} AND {max_value}, NULL, {value_expr})::decimal(18,4)"
        )

    def check_table(table: str) -> DataFrame:
        violations = {
            column: value_if_out_of_range(column, *bounds)
            for column, bounds in VALID_RANGES.get(table, {}).items()
        }
        for column, max_length in MAX_LENGTHS.get(table, {}).items():
            violations[column] = value_if_out_of_range(
                f"length({FULL_NAME if column == 'name' else column})", 0, max_length
            )
        return (
            sources.table(table)
            .withColumns({"table_name": F.lit(table), **violations})
            .filter(F.coalesce(*violations).isNotNull())
            .unpivot(["table_name", "id"], list(violations), "column_name", "measured")
            .filter("measured IS NOT NULL")
        )

    return union_all(map(check_table, MAX_LENGTHS | VALID_RANGES))


def orphan_references(sources: Sources) -> DataFrame:
    """Return ids missing from their parent table, with the count and arrival times of the referencing rows."""

    def check_foreign_key(table: str, column: str, parent: str) -> DataFrame:
        # Aggregate before the join so that each id is joined once, however many rows reference it.
        referenced = (
            sources.table(table)
            .filter(F.isnotnull(column))
            .groupBy(F.col(column).alias("missing_id"))
        )
        referenced = referenced.agg(
            F.count("*").alias("referencing_rows"),
            F.min("id").alias("first_row_id"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        orphans = referenced.join(
            sources.table(parent).selectExpr("id AS missing_id"),
            "missing_id",
            "left_anti",
        )
        return orphans.selectExpr(
            f"'{table}' AS table_name", f"'{column}' AS column_name", "*"
        )

    return union_all(
        check_foreign_key(table, *fk)
        for table, foreign_keys in SOURCE_FOREIGN_KEYS.items()
        for fk in foreign_keys.items()
    )


def find_stale_values(sources: Sources) -> DataFrame:
    """Return values that changed in the source but not in the star schema, because their column is never refreshed."""

    def check_dimension(dimension: Dimension) -> DataFrame:
        insert_only_columns = [
            source
            for column, source in dimension.attributes.items()
            if column not in dimension.refreshed
        ]
        stored = sources.table(dimension.extract).select(
            "id", F.struct(*insert_only_columns).alias("stored")
        )
        current = get_latest_images(
            sources.table(dimension.change_log).select(
                "id", "changed_at", "change_id", *insert_only_columns
            )
        )
        stack_args = ", ".join(
            f"'{column}', stored.{column}, {column}" for column in insert_only_columns
        )
        comparison = current.join(stored, "id").selectExpr(
            f"'{dimension.entity}' AS dimension",
            "id",
            f"stack({len(insert_only_columns)}, {stack_args}) AS (column_name, stored_value, source_value)",
            "changed_at",
        )
        return comparison.filter("NOT stored_value <=> source_value")

    return union_all(map(check_dimension, (SUPPLIER, CUSTOMER, EMPLOYEE)))
