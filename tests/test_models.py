"""Evaluate the models on holdout data and check for data leakage."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from spendmart.models import queries
from spendmart.models.categories import predict_categories
from spendmart.models.clusters import assign_rfm_clusters
from tests.odd_rows import make_edge_case_tables
from tests.support import assert_same_rows, collect_by_key, collect_rows, run_sql

HOLDOUT_START = datetime(queries.HELD_OUT_YEAR, 1, 1)


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def k_means(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 4, replace=False
    )
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


def roc_auc(scores: pd.Series, is_late: pd.Series) -> float:
    n_late = is_late.sum()
    n_on_time = (~is_late).sum()
    return (scores.rank()[is_late].sum() - n_late * (n_late + 1) / 2) / (
        n_late * n_on_time
    )


def test_rfm_cluster_inertia_is_close_to_best_of_ten_k_means_runs(spark, any_dir):
    sql = """SELECT customer_id, (SELECT last_day FROM span) - max(order_day) AS recency_days,
        count(DISTINCT order_id) AS order_count, sum(net) AS lifetime_spend FROM fact_lines GROUP BY customer_id"""
    customers = collect_rows(queries.customer_rfm_clusters(spark, any_dir))
    assert_same_rows(customers, run_sql(any_dir, sql))
    if customers:
        customers_pdf = pd.DataFrame(customers)
        log_features = np.log1p(
            customers_pdf[["recency_days", "order_count", "lifetime_spend"]]
            .to_numpy(float)
            .clip(0)
        )
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        best_inertia = min(inertia(points, k_means(points, seed)) for seed in range(10))
        assert set(customers_pdf.cluster) == {0, 1, 2, 3}
        assert inertia(points, customers_pdf.cluster.to_numpy()) <= 1.15 * best_inertia


@pytest.mark.parametrize("spends", [[5], [5, 900], [100, 101, 102, 10**9]])
def test_up_to_four_distinct_rfm_profiles_get_separate_clusters(spark, spends):
    rows = [(30, 2, spend) for spend in spends for _ in range(50)]
    customers = spark.createDataFrame(
        rows, "recency_days int, order_count bigint, lifetime_spend bigint"
    )
    assert collect_by_key(
        assign_rfm_clusters(customers).distinct(), "cluster", "lifetime_spend"
    ) == dict(enumerate(spends))


def test_late_risk_scores_every_holdout_order(spark, any_dir):
    sql = """SELECT id AS order_id, required_date - order_date::date AS days_allowed,
        shipped_date::date > required_date AS was_late
        FROM src_orders WHERE order_date >= '2024-01-01' AND required_date IS NOT NULL"""
    orders = collect_rows(queries.late_shipment_risk(spark, any_dir))
    assert_same_rows(orders, run_sql(any_dir, sql))
    assert all(0 <= order["late_probability"] <= 1 for order in orders)


def test_late_risk_beats_days_allowed_and_base_rate_baselines(spark, sample_dir):
    scored = (
        queries.late_shipment_risk(spark, sample_dir)
        .where("was_late IS NOT NULL")
        .toArrow()
        .to_pandas()
    )
    sql = """SELECT avg((shipped_date::date > required_date)::int) AS rate
        FROM src_orders WHERE year(order_date) < 2024"""
    base_rate = run_sql(sample_dir, sql)[0]["rate"]
    baseline_auc = roc_auc(-scored.days_allowed, scored.was_late)
    assert roc_auc(scored.late_probability, scored.was_late) >= baseline_auc + 0.02
    assert ((scored.late_probability - scored.was_late) ** 2).mean() < (
        (base_rate - scored.was_late) ** 2
    ).mean()


def test_late_risk_does_not_leak_holdout_outcomes(spark, odd_dir, make_sources):
    tables = make_edge_case_tables()
    for order in tables["orders"]:
        order["received_at"] = HOLDOUT_START
        if order["order_date"] and order["order_date"] >= HOLDOUT_START:
            order["shipped_date"] = datetime(2030, 1, 1)
    perturbed = queries.late_shipment_risk(spark, make_sources(**tables).folder)
    assert_same_rows(
        perturbed, queries.late_shipment_risk(spark, odd_dir).drop("was_late")
    )


def test_every_category_with_history_gets_twelve_forecasts(spark, any_dir):
    sql = """SELECT category_name, make_date(2024, month, 1) AS month_start,
        coalesce(sum(net) FILTER (year = 2024 AND month(order_day) = month), 0) AS actual_net,
        coalesce(sum(net) FILTER (year = 2023 AND month(order_day) = month), 0) AS last_year_net
        FROM (SELECT *, unnest(range(1, 13)) AS month FROM fact_lines) GROUP BY ALL HAVING min(year) < 2024"""
    forecasts = collect_rows(queries.category_spend_forecast(spark, any_dir))
    assert_same_rows(forecasts, run_sql(any_dir, sql))
    assert all(np.isfinite(row["forecast_net"]) for row in forecasts)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, size):
    forecasts = queries.category_spend_forecast(spark, str(data_dir / size))
    errors = forecasts.selectExpr(
        "sum(abs(forecast_net - actual_net))", "sum(abs(last_year_net - actual_net))"
    ).first()
    assert errors[0] < errors[1]


def test_forecast_does_not_leak_holdout_year(spark, odd_dir, make_sources):
    tables = make_edge_case_tables()
    holdout_ids = {
        order["id"]
        for order in tables["orders"]
        if (order["order_date"] or HOLDOUT_START) >= HOLDOUT_START
    }
    for line in tables["order_details"]:
        if line["order_id"] in holdout_ids:
            line["unit_price"] = Decimal(777)
    perturbed = queries.category_spend_forecast(spark, make_sources(**tables).folder)
    assert_same_rows(
        perturbed, queries.category_spend_forecast(spark, odd_dir).drop("actual_net")
    )


def test_every_product_gets_a_known_category(spark, any_dir):
    products = collect_rows(queries.predict_product_categories(spark, any_dir))
    assert_same_rows(
        products,
        run_sql(
            any_dir,
            "SELECT id AS product_id, category AS category_name FROM src_products",
        ),
    )
    known_categories = {product["category_name"] for product in products} - {None}
    for product in products:
        label = product["category_name"]
        predicted = product["predicted_category"]
        assert predicted in known_categories
        assert product["status"] == (
            "missing"
            if label is None
            else "agrees" if label == predicted else "differs"
        )


def test_category_prediction_accuracy_meets_threshold(spark, sample_dir):
    labelled = queries.predict_product_categories(spark, sample_dir).where(
        "status != 'missing'"
    )
    assert labelled.selectExpr("avg(int(status = 'agrees'))").first()[0] >= 0.8


@pytest.mark.parametrize("own", ["Tea", "Spices", "Unheard of", None])
def test_category_prediction_does_not_leak_own_label(make_sources, own):
    samples = [
        ("Zesty TEA", own),
        ("green tea", "Tea"),
        ("pepper", "Spices"),
        ("cumin", "Spices"),
        (None, "Spices"),
    ]
    products = [
        {"id": id, "product_name": name, "category": category}
        for id, (name, category) in enumerate(samples)
    ]
    predictions = predict_categories(make_sources(products=products).products)
    assert collect_by_key(predictions, "product_id", "predicted_category")[0] == "Tea"
