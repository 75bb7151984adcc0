"""Predict the probability that an order ships after its required date, using features known at order time."""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions.dates import day_literal
from spendmart.functions.rules import days_late
from spendmart.functions.text import first_supplier_id
from spendmart.session import run_concurrently
from spendmart.storage.scratch import materialize

# Predictors of shipping time: the carrier, the order month, and the supplier of the first order line.
_CATEGORICAL_COLUMNS = ("shipper_id", "month", "supplier_id")
_FEATURE_COLUMNS = (
    "allowance",
    *(f"pace_of_{factor}" for factor in _CATEGORICAL_COLUMNS),
)

# Pseudo-count of average orders added to each categorical value, which shrinks rare values toward the global mean.
_SMOOTHING_WEIGHT = 5


def predict_late_risk(
    orders: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    cutoff_date: date,
    bin_width: float = 0.05,
) -> DataFrame:
    """Train on shipped orders placed before ``cutoff_date`` and predict ``late_probability`` for orders from then on.

    Categorical columns are target-encoded with historical shipping time, which scales to any number of carriers and
    suppliers. A logistic regression is fitted on these encodings and the days allowed for shipping. Training features
    are rounded to multiples of ``bin_width`` and aggregated, which bounds the training set regardless of order volume.
    """
    examples = materialize(_build_order_examples(orders, order_details, products))
    should_score = F.col("order_day") >= day_literal(cutoff_date)
    training_df = examples.filter(~should_score & F.isnotnull("was_late"))
    order_count, late_count, mean_log_days = training_df.agg(
        F.count("*"), F.count_if("was_late"), F.avg("pace")
    ).first()
    training_df = training_df.withColumn("pace", F.col("pace") - mean_log_days)

    scoring_df = examples.filter(should_score).withColumn(
        "pace", F.lit(None).cast("double")
    )
    if 0 < late_count < order_count:
        encodings = run_concurrently(
            orders.sparkSession,
            *(
                partial(_fit_target_encoding, training_df, factor)
                for factor in _CATEGORICAL_COLUMNS
            ),
        )
        probability = _fit_logistic_regression(
            _with_features(training_df, encodings), bin_width
        )
        scoring_df = _with_features(scoring_df, encodings)
    else:
        probability = F.lit((late_count + 1) / (order_count + 2))
    return scoring_df.select(
        "order_id", "days_allowed", "was_late", probability.alias("late_probability")
    )


def _build_order_examples(
    orders: DataFrame, order_details: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orders with predictors and label. ``pace`` is ln(1 + days to ship), or null for negative durations."""
    order_suppliers = (
        order_details.filter("product_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.min_by("product_id", "id").alias("product_id"))
        .join(
            products.select(
                F.col("id").alias("product_id"),
                first_supplier_id().alias("supplier_id"),
            ),
            "product_id",
        )
    )
    days_to_ship = F.datediff("shipped_date", "order_date")
    examples = orders.filter(
        "order_date IS NOT NULL AND required_date IS NOT NULL"
    ).select(
        F.col("id").alias("order_id"),
        F.to_date("order_date").alias("order_day"),
        "shipper_id",
        F.month("order_date").alias("month"),
        F.datediff("required_date", "order_date").alias("days_allowed"),
        (days_late() > 0).alias("was_late"),
        F.when(days_to_ship >= 0, F.log1p(days_to_ship)).alias("pace"),
    )
    return examples.join(order_suppliers.drop("product_id"), "order_id", "left")


def _fit_target_encoding(past: DataFrame, factor: str) -> DataFrame:
    """Compute the sum and count of ``pace`` for each value of ``factor``.

    The result is materialized so that Spark knows its size and can broadcast small encodings, such as carriers and
    months, instead of shuffling the orders.
    """
    return materialize(
        past.groupBy(factor).agg(
            F.sum("pace").alias("pace_sum"), F.count("pace").alias("pace_count")
        )
    )


def _with_features(orders: DataFrame, encodings: list[DataFrame]) -> DataFrame:
    """Add ``_FEATURE_COLUMNS``. Leave-one-out encoding prevents target leakage, which would overfit rare suppliers."""
    for factor, encoding in zip(_CATEGORICAL_COLUMNS, encodings, strict=True):
        leave_one_out = f"(pace_sum - coalesce(pace, 0)) / (pace_count - int(pace IS NOT NULL) + {_SMOOTHING_WEIGHT})"
        orders = orders.join(encoding, factor, "left").selectExpr(
            "* EXCEPT (pace_sum, pace_count)",
            f"coalesce({leave_one_out}, 0) AS pace_of_{factor}",
        )
    return orders.withColumn("allowance", F.expr("log1p(greatest(days_allowed, 0))"))


def _fit_logistic_regression(examples: DataFrame, bin_width: float) -> Column:
    binned_cols = (
        (F.rint(F.col(name) / bin_width) * bin_width).alias(name)
        for name in _FEATURE_COLUMNS
    )
    weighted_df = materialize(
        examples.groupBy(
            F.col("was_late").cast("double").alias("label"), *binned_cols
        ).count()
    )
    estimator = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4)
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector(F.array(*_FEATURE_COLUMNS)))
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURE_COLUMNS, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
