"""Entry points that fit and apply each model directly from a source directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendmart.models.categories import predict_categories
from spendmart.models.clusters import assign_rfm_clusters
from spendmart.models.forecast import forecast_monthly_spend
from spendmart.models.lateness import predict_late_risk
from spendmart.reports.customers import compute_rfm_metrics
from spendmart.session import entry_point
from spendmart.sources.tables import Sources
from spendmart.warehouse.star import read_source_star

# The predictive models are trained on data from before this year.
HELD_OUT_YEAR = 2024


@entry_point
def customer_rfm_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign customers to four clusters by recency, frequency and spend."""
    return assign_rfm_clusters(
        compute_rfm_metrics(read_source_star(spark, source_dir)), clusters=4
    )


@entry_point
def late_shipment_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the late shipment probability of each order placed from 2024 onward, training on earlier orders."""
    sources = Sources(spark, source_dir)
    return predict_late_risk(
        sources.orders,
        sources.order_details,
        sources.products,
        date(HELD_OUT_YEAR, 1, 1),
    )


@entry_point
def category_spend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each category's monthly spend for 2024 from prior years and return it alongside the actuals."""
    return forecast_monthly_spend(read_source_star(spark, source_dir), HELD_OUT_YEAR)


@entry_point
def predict_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each product's category from name and price, to fill missing values and flag miscategorized products."""
    return predict_categories(Sources(spark, source_dir).products)
