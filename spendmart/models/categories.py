"""Product category prediction based on the categories of other products with the same words in their names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.text import ascii_lower
from spendmart.operators.frames import join_aggregate

# A product's features are the words in its name, its price band and a fallback feature shared by all products. The
# fallback predicts the most common category when no other feature applies. Neither can collide with a word.
_PRICE_BAND_EXPR = "'$' || floor(2 * log2(list_price))"
_FALLBACK_FEATURE = "*"


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's ``predicted_category`` and whether its own category ``agrees``, ``differs`` or is ``missing``.

    Each feature predicts the most common category among the other products with that feature, and the prediction with
    the highest confidence is used (a decision list; Yarowsky, 1994). Counts are leave-one-out, so that a mislabelled
    product's own category doesn't leak into its prediction. Leaving a product out can only promote the runner-up, so
    only the top two categories per feature are needed, however many there are.
    """
    features = _extract_features(products)
    adjusted_best = "struct(best.products - int(best.category <=> category_name) AS products, best.category)"
    adjusted_runner_up = "struct(runner_up.products - int(runner_up.category <=> category_name) AS products, runner_up.category)"
    other_product_count = "labelled - int(category_name IS NOT NULL)"
    # Smooth by adding one to the denominator, so that a rare feature gets lower confidence than a frequent one.
    confidence = f"if(clue = '{_FALLBACK_FEATURE}', 0, lead.products / ({other_product_count} + 1))"
    candidate = f"if(lead.products > 0, struct({confidence} AS reliability, lead.category), NULL)"
    status = """CASE
        WHEN category_name IS NULL THEN 'missing'
        WHEN category_name = predicted_category THEN 'agrees'
        ELSE 'differs'
    END"""
    return (
        join_aggregate(
            features, _get_top_categories_per_feature(features), "clue", "left"
        )
        .withColumn("lead", F.expr(f"greatest({adjusted_best}, {adjusted_runner_up})"))
        .groupBy("product_id", "category_name")
        .agg(F.expr(f"max({candidate}).category AS predicted_category"))
        .withColumn("status", F.expr(status))
    )


def _extract_features(products: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        ascii_lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    features = F.array_union(
        F.coalesce(words, F.array()),
        F.array(F.expr(_PRICE_BAND_EXPR), F.lit(_FALLBACK_FEATURE)),
    )
    return products.select(
        F.col("id").alias("product_id"),
        F.col("category").alias("category_name"),
        F.explode(features).alias("clue"),
    ).filter("clue IS NOT NULL")


def _get_top_categories_per_feature(features: DataFrame) -> DataFrame:
    """Return each feature's ``labelled`` product count and its ``best`` and ``runner_up`` categories with their counts."""
    category_counts = (
        features.filter("category_name IS NOT NULL")
        .groupBy("clue", F.col("category_name").alias("category"))
        .agg(F.count("*").alias("products"))
    )
    # Spark also applies the row_number limit before the shuffle, so a feature with many categories doesn't cause skew.
    rank = F.row_number().over(
        Window.partitionBy("clue").orderBy(F.desc("products"), F.desc("category"))
    )
    top_categories = (
        category_counts.withColumn("place", rank)
        .filter("place <= 2")
        .groupBy("clue")
        .agg(
            F.expr("max(struct(products, category)) FILTER (WHERE place = 1) AS best"),
            F.expr(
                "max(struct(products, category)) FILTER (WHERE place = 2) AS runner_up"
            ),
        )
    )
    return top_categories.join(
        category_counts.groupBy("clue").agg(F.sum("products").alias("labelled")), "clue"
    )
