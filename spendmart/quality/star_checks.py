"""Post-load checks on the stored star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.money import total
from spendmart.operators.frames import union_all
from spendmart.storage.table import TableSpec
from spendmart.warehouse.dimensions import CUSTOMER, EMPLOYEE, PRODUCT, SUPPLIER
from spendmart.warehouse.history import History
from spendmart.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIM_SHIPPER,
    DIM_SUPPLIER,
    DIMENSION_TABLES,
    FACT_ORDER_LINES,
    STAR_TABLES,
)
from spendmart.warehouse.star import StoredStarSchema
from spendmart.warehouse.store import Warehouse

# Foreign keys of the star schema, as (referencing table, column, referenced dimension).
FOREIGN_KEYS = {
    "fk_product_supplier": (DIM_PRODUCT, "supplier_key", DIM_SUPPLIER),
    "fk_fl_product": (FACT_ORDER_LINES, "product_key", DIM_PRODUCT),
    "fk_fl_customer": (FACT_ORDER_LINES, "customer_key", DIM_CUSTOMER),
    "fk_fl_employee": (FACT_ORDER_LINES, "employee_key", DIM_EMPLOYEE),
    "fk_fl_supplier": (FACT_ORDER_LINES, "supplier_key", DIM_SUPPLIER),
    "fk_fl_shipper": (FACT_ORDER_LINES, "shipper_key", DIM_SHIPPER),
    "fk_fl_odate": (FACT_ORDER_LINES, "order_date_key", DIM_DATE),
    "fk_fl_rdate": (FACT_ORDER_LINES, "required_date_key", DIM_DATE),
    "fk_fl_sdate": (FACT_ORDER_LINES, "shipped_date_key", DIM_DATE),
}

# Candidate grains of the fact table. The first two must be unique; the others show which joins would fan out.
GRAINS = {
    "order_line_key": ("order_line_key",),
    "source_line": ("line_id",),
    "order": ("order_id",),
    "order_product": ("order_id", "product_key"),
    "order_product_terms": (
        "order_id",
        "product_key",
        "unit_price",
        "quantity",
        "discount",
    ),
}

_DISTINCT_COUNTS = {
    "distinct_lines": "line_id",
    "order_count": "order_id",
    "customer_count": "customer_key",
    "product_count": "product_key",
}


def compute_table_totals(star: StoredStarSchema) -> DataFrame:
    """Return each table's row count, distinct key count and source id range, plus the fact table's net total."""

    def summarize(spec: TableSpec) -> DataFrame:
        source_id = spec.key[0]
        # Count distinct keys separately to avoid shuffling a copy of the other aggregates for every key.
        distinct_keys = (
            star.read(spec).agg(F.count_distinct(_get_primary_key(spec))).scalar()
        )
        agg_exprs = [
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            distinct_keys.alias("distinct_keys"),
            F.min(source_id).cast("bigint").alias("min_id"),
            F.max(source_id).cast("bigint").alias("max_id"),
        ]
        if spec is FACT_ORDER_LINES:
            agg_exprs.append(total("net_amount").alias("net_total"))
        return star.read(spec).agg(*agg_exprs)

    return union_all(map(summarize, STAR_TABLES))


def dimension_keys(star: StoredStarSchema) -> DataFrame:
    """Check each dimension's primary key and source id for nulls and duplicates, which would drop or fan out facts."""

    def check_key(spec: TableSpec, column: str) -> DataFrame:
        return star.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"'{column}' AS column_name",
            "count(*) AS row_count",
            f"count(*) - count({column}) AS null_keys",
            f"count({column}) - count(DISTINCT {column}) AS surplus_rows",
        )

    results = union_all(
        check_key(spec, column)
        for spec in DIMENSION_TABLES
        for column in spec.schema.names[:2]
    )
    return results.withColumn("passed", F.expr("null_keys = 0 AND surplus_rows = 0"))


def check_version_continuity(warehouse: Warehouse, history: History) -> DataFrame:
    """Return one row counting SCD Type 2 violations that would make an as-of lookup match zero or multiple versions.

    A link is broken if a version's ``valid_to`` differs from the next ``valid_from``, or the last one isn't current.
    Each id must also start at version 1, have no duplicate versions, and have exactly one current version.
    """
    versions = warehouse.read(history.versions).withColumnRenamed(
        history.dimension.id, "id"
    )
    # Aggregate to one row per id and version so that duplicates don't fan out in the join.
    distinct_versions = versions.groupBy("id", "version").agg(
        F.count("*").alias("copies"),
        F.count_if("is_current").alias("current"),
        F.min("valid_from").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
    )
    next_versions = distinct_versions.selectExpr(
        "id", "version - 1 AS version", "valid_from AS next_from", "true AS has_next"
    )
    is_linked = "if(has_next, valid_to = next_from AND current = 0, valid_to IS NULL AND current > 0)"
    stats_by_id = (
        distinct_versions.join(next_versions, ["id", "version"], "left")
        .groupBy("id")
        .agg(
            F.sum("current").alias("current"),
            F.min("version").alias("first_version"),
            F.expr("sum(copies - 1) AS repeated_versions"),
            F.expr(f"count_if(({is_linked}) IS NOT TRUE) AS broken_links"),
            F.expr("count_if(valid_to <= valid_from) AS empty_versions"),
        )
    )
    violation_counts = {
        **{
            name: f"coalesce(sum({name}), 0)"
            for name in ("broken_links", "empty_versions", "repeated_versions")
        },
        "missing_first_versions": "count_if(NOT first_version <=> 1)",
        "ids_without_one_current": "count_if(current != 1)",
    }
    return stats_by_id.selectExpr(
        f"'{history.versions.name}' AS table_name",
        "count(*) AS id_count",
        "coalesce(sum(current), 0) AS current_versions",
        *(f"{count_expr} AS {name}" for name, count_expr in violation_counts.items()),
    ).withColumn("passed", F.expr(f"{' + '.join(violation_counts)} = 0"))


def foreign_keys(star: StoredStarSchema) -> DataFrame:
    """Count null keys and orphan rows for each foreign key. Null keys pass the check."""

    def check_foreign_key(
        name: str, table: TableSpec, column: str, dimension: TableSpec
    ) -> DataFrame:
        parent_keys = star.read(dimension).selectExpr(
            f"{_get_primary_key(dimension)} AS key", "true AS is_known"
        )
        # Aggregate before the join so that each key is joined once, however many rows reference it.
        key_counts = star.read(table).groupBy(F.col(column).alias("key")).count()
        return key_counts.join(parent_keys, "key", "left").selectExpr(
            f"'{name}' AS constraint_name",
            "coalesce(sum(count), 0) AS rows_checked",
            "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS null_keys",
            "coalesce(sum(count) FILTER (WHERE key IS NOT NULL AND is_known IS NULL), 0) AS orphan_rows",
        )

    results = union_all(
        check_foreign_key(name, *fk) for name, fk in FOREIGN_KEYS.items()
    )
    return results.withColumn("passed", F.col("orphan_rows") == 0)


def grains(fact: DataFrame) -> DataFrame:
    """Return duplicate key counts for each candidate grain."""

    def check_grain(name: str, columns: tuple[str, ...]) -> DataFrame:
        key_counts = fact.groupBy(*columns).count()
        return key_counts.selectExpr(
            f"'{name}' AS grain",
            "coalesce(sum(count), 0) AS row_count",
            "count(*) AS distinct_keys",
            "count_if(count > 1) AS repeated_keys",
            "coalesce(sum(count - 1), 0) AS surplus_rows",
            "coalesce(max(count), 0) AS max_rows_per_key",
        )

    results = union_all(check_grain(name, columns) for name, columns in GRAINS.items())
    return results.withColumn("holds", F.col("repeated_keys") == 0)


def compute_yearly_control_totals(star: StoredStarSchema) -> DataFrame:
    """Compute control totals per order year to detect missing, duplicated or rekeyed rows."""
    dimensions = (PRODUCT, CUSTOMER, EMPLOYEE, SUPPLIER)
    lines = star.fact
    for dimension in dimensions:
        lines = lines.join(
            star.read(dimension.table).select(dimension.key, dimension.id),
            dimension.key,
            "left",
        )
    yearly_totals = lines.groupBy("order_year").agg(
        F.count("*").alias("line_count"),
        total("net_amount").alias("net_amount"),
        F.count_if(
            F.expr(" OR ".join(f"{dimension.id} IS NULL" for dimension in dimensions))
        ).alias("orphan_lines"),
    )
    # Compute each distinct count from its own column. A single aggregation would expand every line into five rows.
    for name, column in _DISTINCT_COUNTS.items():
        yearly_totals = yearly_totals.join(
            star.fact.groupBy("order_year").agg(F.count_distinct(column).alias(name)),
            "order_year",
        )
    return yearly_totals.selectExpr(
        "order_year AS year",
        "line_count",
        *_DISTINCT_COUNTS,
        "net_amount",
        "orphan_lines",
    )


def _get_primary_key(spec: TableSpec) -> str:
    return spec.schema.names[0]
