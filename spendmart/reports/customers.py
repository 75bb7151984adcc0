"""Customer value, retention and order frequency."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.dates import to_month_index, from_month_index
from spendmart.functions.money import to_money, percent, ratio, total
from spendmart.functions.rules import STANDARD_SEGMENTS, SegmentRule
from spendmart.operators.frames import union_all
from spendmart.operators.quantiles import compute_exact_quantiles
from spendmart.storage.scratch import materialize
from spendmart.warehouse.star import StarSchema

# The expression that each RFM score ranks by, signed so that higher is better.
_RFM_RANKING_EXPRS = {
    "r_score": "-recency_days",
    "f_score": "order_count",
    "m_score": "lifetime_spend",
}
_MAX_SCORE = 5


def compute_lifetime_metrics(star: StarSchema) -> DataFrame:
    """Return order count, lifetime spend and recency in days as of the calendar's end for each customer with orders."""
    metrics = star.orders().groupBy("customer_key")
    metrics = metrics.agg(
        F.count("*").alias("order_count"),
        total("net_amount").alias("lifetime_spend"),
        F.max("order_date").alias("last_order_date"),
    )
    customers = star.customers.selectExpr(
        "customer_key", "customer_id", "company_name AS customer", "country"
    )
    return metrics.join(customers, "customer_key").withColumn(
        "recency_days", F.datediff(star.last_day, "last_order_date")
    )


def compute_rfm_metrics(star: StarSchema) -> DataFrame:
    """Return recency, frequency and spend per customer, materialized because they are read several times."""
    return materialize(
        compute_lifetime_metrics(star).select(
            "customer_id", "recency_days", "order_count", "lifetime_spend"
        )
    )


def value_segments(
    star: StarSchema, rule: SegmentRule = STANDARD_SEGMENTS
) -> DataFrame:
    """Assign each customer to one of four segments by spend and order count, sorted by descending lifetime spend."""
    segments = compute_lifetime_metrics(star).select(
        "customer_id",
        "customer",
        "country",
        "order_count",
        "lifetime_spend",
        ratio("lifetime_spend", "order_count").alias("avg_order_value"),
        "last_order_date",
        F.col("recency_days").alias("days_since_last_order"),
        rule.label().alias("customer_segment"),
    )
    return segments.orderBy(F.desc("lifetime_spend"), "customer_id")


def compute_rfm_scores(star: StarSchema) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5, adding a point for every 20% of customers ranked strictly lower.

    A value has at least 20% of customers below it if and only if it exceeds the first quintile, and so on. Twelve exact
    quantiles therefore determine all scores, which avoids ranking the customers themselves.
    """
    customers = compute_rfm_metrics(star)
    metrics = customers.select(
        *(
            to_money(F.expr(ranking_expr)).alias(score)
            for score, ranking_expr in _RFM_RANKING_EXPRS.items()
        )
    )
    probabilities = {
        f"cut_{step}": Fraction(step, _MAX_SCORE) for step in range(1, _MAX_SCORE)
    }
    quintiles = compute_exact_quantiles(
        metrics.unpivot([], list(_RFM_RANKING_EXPRS), "score", "merit"),
        ["score"],
        "merit",
        probabilities,
    )
    thresholds = {
        row.score: [row[name] for name in probabilities] for row in quintiles.collect()
    }

    def compute_score(score: str) -> Column:
        return sum(
            (
                (F.expr(_RFM_RANKING_EXPRS[score]) > threshold).cast("int")
                for threshold in thresholds.get(score, ())
            ),
            F.lit(1),
        )

    return customers.withColumns(
        {score: compute_score(score) for score in _RFM_RANKING_EXPRS}
    ).withColumn("rfm", F.concat(*_RFM_RANKING_EXPRS))


def cohort_retention(star: StarSchema) -> DataFrame:
    """Return quarterly active customers, spend and retention for cohorts defined by the quarter of the first order."""
    quarter = F.floor(to_month_index("order_date") / 3).cast("int").alias("quarter")
    activity = materialize(
        star.lines(by_order=True)
        .groupBy("customer_key", quarter)
        .agg(total("net_amount").alias("net"))
        .withColumn("cohort", F.min("quarter").over(Window.partitionBy("customer_key")))
        .groupBy("cohort", "quarter")
        .agg(F.count("*").alias("customers"), total("net").alias("net"))
    )
    quarter_range = F.sequence("cohort", activity.agg(F.max("quarter")).scalar())
    quarter_spine = activity.filter("quarter = cohort").select(
        "cohort", F.explode(quarter_range).alias("quarter")
    )
    return (
        union_all([activity, quarter_spine.withColumn("customers", F.lit(0))])
        .groupBy("cohort", "quarter")
        .agg(
            F.sum("customers").alias("active_customers"),
            total("net").alias("net_spend"),
        )
        .withColumn("first_month", F.col("cohort") * 3)
        .select(
            from_month_index("first_month").alias("cohort_start"),
            F.expr("quarter - cohort AS quarters_since"),
            F.first("active_customers")
            .over(Window.partitionBy("cohort").orderBy("quarter"))
            .alias("cohort_size"),
            "active_customers",
            "net_spend",
        )
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )


def compute_segment_migration(
    star: StarSchema, rule: SegmentRule = STANDARD_SEGMENTS
) -> DataFrame:
    """Count customer transitions between value segments at each year end. First-time customers start from ``New``.

    Only years with orders are computed per customer. Inactive years are forward-filled after aggregation.
    """
    customer_window = Window.partitionBy("customer_key").orderBy("year")
    transitions = materialize(
        star.orders()
        .groupBy("customer_key", F.year("order_date").alias("year"))
        .agg(F.count("*").alias("orders"), total("net_amount").alias("net"))
        .withColumns(
            {
                "order_count": F.sum("orders").over(customer_window),
                "lifetime_spend": F.sum("net").over(customer_window),
            }
        )
        .withColumn("to_segment", rule.label())
        .withColumn(
            "from_segment", F.lag("to_segment", default="New").over(customer_window)
        )
        .withColumn("next_year", F.lead("year").over(customer_window))
        .groupBy("year", "next_year", "from_segment", "to_segment")
        .agg(F.count("*").alias("customers"), total("net").alias("net"))
    )
    end_year = F.coalesce(
        F.col("next_year") - 1, transitions.agg(F.max("year")).scalar()
    )
    return (
        transitions.withColumn(
            "idle_years", F.explode(F.sequence(F.lit(0), end_year - F.col("year")))
        )
        .groupBy(
            F.expr("year + idle_years AS year"),
            F.expr("if(idle_years = 0, from_segment, to_segment) AS from_segment"),
            "to_segment",
        )
        .agg(
            F.sum("customers").alias("customer_count"),
            total(F.expr("if(idle_years = 0, net, 0)")).alias("net_spend"),
        )
    )


def compute_order_gaps(orders: DataFrame) -> DataFrame:
    """Summarize gaps between each customer's order dates. Customers inactive beyond their longest gap are lapsed.

    Orders are first deduplicated by customer and day, so the calendar bounds the input to the window and the median.
    """
    order_dates = orders.selectExpr("customer_id", "date(order_date) AS day").dropna()
    as_of_date = order_dates.agg(F.max("day")).scalar()
    gap = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )
    return (
        order_dates.distinct()
        .withColumn("gap", gap)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_days"),
            F.median("gap").cast("decimal(18,1)").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("day").alias("last_day"),
        )
        .filter("order_days >= 2")
        .withColumn("days_silent", F.datediff(as_of_date, "last_day"))
        .withColumn("is_lapsed", F.expr("days_silent > max_gap_days"))
        .drop("last_day")
    )
