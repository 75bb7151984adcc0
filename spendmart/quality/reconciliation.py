"""Source-to-target reconciliation: every order line is either in the fact table or quarantined with a reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.money import (
    LINE_AMOUNT_TYPE,
    gross_amount,
    to_money_or_zero,
    net_amount,
    total,
)
from spendmart.operators.frames import create_labels_df
from spendmart.sources.schemas import ORDER_DETAIL_COLUMNS
from spendmart.sources.tables import Sources
from spendmart.storage.table import TableSpec
from spendmart.warehouse.calendar import get_order_date_range
from spendmart.warehouse.dimensions import join_first_supplier
from spendmart.warehouse.schema import FACT_ORDER_LINES
from spendmart.warehouse.store import Warehouse

QUARANTINE = TableSpec(
    "quarantined_order_lines",
    f"id bigint, reason string, {ORDER_DETAIL_COLUMNS}, received_at timestamp_ntz",
    key=["id"],
)

# Reasons for excluding a line from the fact table. The first matching rule is reported.
REJECTION_RULES = {
    "no_order": "has_order IS NULL",
    "no_product": "has_product IS NULL",
    "no_supplier": "has_supplier IS NULL",
    "no_customer": "has_customer IS NULL",
    "no_employee": "has_employee IS NULL",
    "outside_calendar": "in_calendar IS NOT TRUE",
    "bad_amount": "gross_amount IS NULL OR net_amount IS NULL",
}
LOADED = "loaded"


def find_rejected_lines(sources: Sources) -> DataFrame:
    """Return the source lines that should be excluded from the fact table, each with its ``reason``.

    The result is derived from the source alone and shares no join with the load, so that it can catch a faulty load.
    """

    def build_lookup(entity: str, *columns: str) -> DataFrame:
        return sources.table(f"src_{entity}s").selectExpr(
            f"id AS {entity}_id", f"true AS has_{entity}", *columns
        )

    last_day = get_order_date_range(sources.orders).select("last_day").scalar()
    orders = (
        build_lookup("order", "customer_id", "employee_id", "order_date")
        .withColumn("in_calendar", F.to_date("order_date") <= last_day)
        .join(build_lookup("customer"), "customer_id", "left")
        .join(build_lookup("employee"), "employee_id", "left")
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in REJECTION_RULES.items()
    )
    return (
        sources.order_details.join(orders, "order_id", "left")
        .join(
            join_first_supplier(
                build_lookup("product", "supplier_ids"),
                build_lookup("supplier"),
                "left",
            ),
            "product_id",
            "left",
        )
        .withColumns(
            {
                "gross_amount": gross_amount(LINE_AMOUNT_TYPE),
                "net_amount": net_amount(LINE_AMOUNT_TYPE),
            }
        )
        .selectExpr(
            *sources.order_details.columns, f"CASE {when_clauses} END AS reason"
        )
        .filter("reason IS NOT NULL")
    )


def quarantine_rejected_lines(sources: Sources, warehouse: Warehouse) -> None:
    """Overwrite the warehouse's quarantine table with the result of :func:`find_rejected_lines`."""
    warehouse.table(QUARANTINE).replace(find_rejected_lines(sources))


def reconcile_line_counts(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Count source lines per outcome. ``fact_rows`` should equal ``line_count`` for loaded lines and 0 otherwise."""
    fact_counts = (
        warehouse.read(FACT_ORDER_LINES).groupBy(F.col("line_id").alias("id")).count()
    )
    outcome_totals = (
        sources.order_details.select(
            "id", "order_id", net_amount(LINE_AMOUNT_TYPE).alias("net")
        )
        .join(warehouse.read(QUARANTINE).select("id", "reason"), "id", "left")
        .join(fact_counts, "id", "left")
        .groupBy(F.coalesce("reason", F.lit(LOADED)).alias("outcome"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            total("net").alias("net_amount"),
            F.sum("count").alias("fact_rows"),
        )
    )
    return (
        create_labels_df(sources.spark, "outcome", [*REJECTION_RULES, LOADED])
        .join(outcome_totals, "outcome", "left")
        .withColumn("net_amount", to_money_or_zero("net_amount"))
        .fillna({"line_count": 0, "order_count": 0, "fact_rows": 0})
    )
