"""Entry points that run each report directly against a source directory, without building a warehouse first."""

from pyspark.sql import DataFrame, SparkSession

from spendmart.operators.changes import union_snapshot_and_log, build_current_snapshot
from spendmart.reports import (
    categories,
    customers,
    employees,
    estimates,
    inventory,
    orders,
    products,
    summaries,
    suppliers,
)
from spendmart.sources.sizing import sized_entry_point
from spendmart.sources.tables import Sources
from spendmart.warehouse.star import read_source_star
from spendmart.warehouse.store import Warehouse


@sized_entry_point
def supplier_spend_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank suppliers by net spend, with their share and cumulative share, for vendor consolidation."""
    return suppliers.spend_concentration(read_source_star(spark, source_dir))


@sized_entry_point
def supplier_days_to_ship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute average, minimum and maximum days from order to shipment per supplier, slowest first."""
    return suppliers.days_to_ship(read_source_star(spark, source_dir))


@sized_entry_point
def supplier_late_shipment_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank suppliers by the percentage of their order lines that shipped after the required date."""
    return suppliers.late_shipment_rate(read_source_star(spark, source_dir))


@sized_entry_point
def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute spend, spend rank, customer count, late shipment rate and discount leakage for every supplier."""
    return suppliers.scorecard(read_source_star(spark, source_dir))


@sized_entry_point
def supplier_rolling_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly spend per supplier, with trailing 12-month spend and distinct customers."""
    return suppliers.rolling_spend(read_source_star(spark, source_dir))


@sized_entry_point
def supplier_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each supplier's year-over-year price change on like-for-like purchases."""
    return suppliers.price_index(read_source_star(spark, source_dir))


@sized_entry_point
def category_spend_qoq(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute spend and units per category and quarter, with quarter-over-quarter growth."""
    return categories.quarterly_spend(read_source_star(spark, source_dir))


@sized_entry_point
def fiscal_quarter_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute category spend by fiscal quarter (year starting in July), with year-to-date and prior-year comparison."""
    return categories.fiscal_spend(read_source_star(spark, source_dir), first_month=7)


@sized_entry_point
def category_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the seasonality index per category and calendar month."""
    return categories.compute_seasonality_index(read_source_star(spark, source_dir))


@sized_entry_point
def category_supplier_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute supplier spend concentration per category and year."""
    return categories.compute_supplier_concentration(
        read_source_star(spark, source_dir)
    )


@sized_entry_point
def top_suppliers_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three suppliers per category and year, with their prior-year rank."""
    return categories.top_suppliers(read_source_star(spark, source_dir))


@sized_entry_point
def price_volume_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each category's year-over-year spend change into volume, price and assortment effects."""
    return categories.price_volume_bridge(read_source_star(spark, source_dir))


@sized_entry_point
def product_reorder_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active products with their supplier, reorder level and order volume."""
    return products.reorder_volume(read_source_star(spark, source_dir))


@sized_entry_point
def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by net revenue."""
    return products.top_by_revenue(read_source_star(spark, source_dir))


@sized_entry_point
def discount_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute revenue lost to discounts by product, by category and overall."""
    return products.discount_leakage(read_source_star(spark, source_dir))


@sized_entry_point
def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of category spend."""
    return products.abc_classes(read_source_star(spark, source_dir))


@sized_entry_point
def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five orders, with their lift."""
    return products.find_frequent_product_pairs(
        Sources(spark, source_dir).order_details
    )


@sized_entry_point
def customer_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment customers by lifetime spend and order count, and report days since their last order."""
    return customers.value_segments(read_source_star(spark, source_dir))


@sized_entry_point
def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value, relative to all other customers."""
    return customers.compute_rfm_scores(read_source_star(spark, source_dir))


@sized_entry_point
def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute retention and spend in subsequent quarters for each quarterly customer cohort."""
    return customers.cohort_retention(read_source_star(spark, source_dir))


@sized_entry_point
def customer_segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute customer migration between value segments across consecutive year ends."""
    return customers.compute_segment_migration(read_source_star(spark, source_dir))


@sized_entry_point
def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the gaps between each customer's orders, and whether the current gap exceeds all previous ones."""
    return customers.compute_order_gaps(Sources(spark, source_dir).orders)


@sized_entry_point
def sales_rep_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each sales rep's net sales, order count and order value year over year."""
    return employees.yearly_sales(read_source_star(spark, source_dir))


@sized_entry_point
def sales_by_reporting_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up net sales through the management hierarchy."""
    star = read_source_star(spark, source_dir)
    return employees.roll_up_sales_by_reporting_line(star, star.sources.employees)


@sized_entry_point
def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order with its line totals, counting freight once per order."""
    sources = Sources(spark, source_dir)
    return orders.compute_order_totals(sources.orders, sources.order_details)


@sized_entry_point
def allocate_freight_to_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each order's shipping fee to its lines, exact to the cent, so that freight is additive at line grain."""
    sources = Sources(spark, source_dir)
    return orders.allocate_freight(sources.orders, sources.order_details)


@sized_entry_point
def shipper_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute order count, freight, days to ship and late orders per shipper and year."""
    sources = Sources(spark, source_dir)
    return orders.compute_shipper_performance(sources.orders, sources.shippers)


@sized_entry_point
def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the daily backlog: open orders, their net value and overdue orders."""
    sources = Sources(spark, source_dir)
    return orders.compute_daily_backlog(sources.orders, sources.order_details)


@sized_entry_point
def products_at_reorder_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find active products at or below their reorder level, with their supplier."""
    star = read_source_star(spark, source_dir)
    return inventory.find_low_stock_products(star.sources.products, star)


@sized_entry_point
def stock_days_of_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute days of cover for each active product's current stock, based on the last 90 days of demand."""
    sources = Sources(spark, source_dir)
    current_products = build_current_snapshot(sources.products, sources.product_changes)
    return inventory.compute_days_of_cover(
        current_products, sources.orders, sources.order_details
    )


@sized_entry_point
def low_stock_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find every period during which a product stayed at or below its reorder level."""
    sources = Sources(spark, source_dir)
    return inventory.find_low_stock_periods(
        union_snapshot_and_log(sources.products, sources.product_changes)
    )


@sized_entry_point
def report_kpi_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the dashboard KPIs by month, by year and overall."""
    return summaries.headline_measures(read_source_star(spark, source_dir))


@sized_entry_point
def spend_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a spend cube over category, supplier country and year, with all subtotals."""
    return summaries.spend_cube(read_source_star(spark, source_dir))


@sized_entry_point
def approx_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct customers per category by month, by year and overall, from stored monthly sketches."""
    sketch_table = Warehouse.temporary(spark).table(estimates.CUSTOMER_SKETCHES)
    sketch_table.replace(
        estimates.build_monthly_customer_sketches(read_source_star(spark, source_dir))
    )
    return estimates.estimate_distinct_customers(sketch_table.read())


@sized_entry_point
def approx_line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line value per category and year, for setting approval limits."""
    return estimates.estimate_line_value_quantiles(read_source_star(spark, source_dir))


@sized_entry_point
def approx_frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the products on at least 0.1% of all order lines, using a bounded-memory sketch."""
    return estimates.find_frequent_products(Sources(spark, source_dir).order_details)
