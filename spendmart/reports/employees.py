"""Sales per employee and per team."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.money import (
    growth_percent,
    to_money,
    to_money_or_zero,
    ratio,
    total,
)
from spendmart.operators.hierarchy import roll_up_hierarchy
from spendmart.warehouse.star import StarSchema


def yearly_sales(star: StarSchema) -> DataFrame:
    """Return sales and order count per employee and year, with growth over the employee's previous year with sales."""
    grouped_by_year = star.orders().groupBy(
        "employee_key", F.year("order_date").alias("year")
    )
    employees = star.employees.selectExpr(
        "employee_key", "employee_id", "full_name AS employee", "title"
    )
    prior_sales = F.lag("annual_net_sales").over(
        Window.partitionBy("employee_key").orderBy("year")
    )
    metrics = (
        grouped_by_year.agg(
            total("net_amount").alias("annual_net_sales"),
            F.count("*").alias("orders_handled"),
        )
        .withColumn("avg_order_value", ratio("annual_net_sales", "orders_handled"))
        .withColumn("prior_year_sales", prior_sales)
        .withColumn(
            "yoy_growth_pct", growth_percent("annual_net_sales", "prior_year_sales")
        )
    )
    return (
        employees.join(metrics, "employee_key")
        .drop("employee_key")
        .orderBy("employee", "year", "employee_id")
    )


def roll_up_sales_by_reporting_line(
    star: StarSchema, source_employees: DataFrame
) -> DataFrame:
    """Return each employee's own and rolled-up team sales, with their top-level manager and depth in the hierarchy.

    Managers come from the source because the star schema doesn't store them. ``top_id`` and ``depth`` are null if the
    reporting line contains a cycle.
    """
    sales = (
        star.lines(by_order=True)
        .groupBy("employee_key")
        .agg(total("net_amount").alias("amount"))
        .join(
            star.employees.selectExpr("employee_key", "employee_id AS node"),
            "employee_key",
        )
    )
    nodes = source_employees.selectExpr("id AS node", "reports_to_id AS parent").join(
        sales, "node", "left"
    )
    return roll_up_hierarchy(
        nodes.withColumn("amount", to_money_or_zero("amount"))
    ).select(
        F.col("node").alias("employee_id"),
        F.col("top").alias("top_id"),
        F.col("depth").cast("int"),
        F.col("size").alias("team_size"),
        F.col("amount").alias("own_net"),
        to_money("total").alias("team_net"),
    )
