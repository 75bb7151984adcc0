"""Check that sketch-based estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

from spendmart.reports import queries
from spendmart.reports.estimates import find_frequent_products
from tests.support import assert_same_rows, collect_by_key, collect_rows, run_sql


def assert_frequent_products(
    estimates: dict[int, tuple[int, int]], exact_counts: dict[int, int]
) -> None:
    exact_total = sum(exact_counts.values())
    assert estimates.keys() >= {
        product_id
        for product_id, count in exact_counts.items()
        if count >= 0.001 * exact_total
    }
    for product_id, (estimate, total_lines) in estimates.items():
        assert exact_counts[product_id] >= 0.0005 * exact_total
        assert abs(estimate - exact_counts[product_id]) <= 0.0005 * exact_total
        assert total_lines == exact_total


def test_customer_reach(spark, any_dir):
    sql = """SELECT category_name, year, month(order_day) AS month_num, count(*) AS line_count,
        count(DISTINCT customer_id) AS customers FROM fact_lines GROUP BY category_name, ROLLUP (year, month_num)"""
    exact_by_group = {
        (row["category_name"], row["year"], row["month_num"]): row
        for row in run_sql(any_dir, sql)
    }
    estimates = collect_rows(queries.approx_customer_reach(spark, any_dir))
    outlier_count = 0
    assert len(estimates) == len(exact_by_group)
    for row in estimates:
        expected = exact_by_group.pop(
            (row["category_name"], row["year"], row["month_num"])
        )
        assert row["level"] == (
            "month" if row["month_num"] else "year" if row["year"] else "total"
        )
        assert row["line_count"] == expected["line_count"]
        error = abs(row["approx_customers"] - expected["customers"])
        assert error <= max(2, 0.15 * expected["customers"])
        outlier_count += error > max(2, 0.05 * expected["customers"])
    assert outlier_count <= 0.05 * len(estimates)


def test_line_value_quantiles(spark, any_dir):
    sql = """SELECT category_name, year, count(*) AS line_count, min(net) AS min_net, max(net) AS max_net,
        list(net ORDER BY net) AS nets FROM fact_lines GROUP BY ALL"""
    exact_rows = run_sql(any_dir, sql)
    net_amounts_by_group = {
        (row["category_name"], row["year"]): row.pop("nets") for row in exact_rows
    }
    estimates = collect_rows(queries.approx_line_value_quantiles(spark, any_dir))
    assert_same_rows(estimates, exact_rows)
    for row in estimates:
        net_amounts = net_amounts_by_group[row["category_name"], row["year"]]
        assert (
            row["min_net"]
            <= row["p50_net"]
            <= row["p90_net"]
            <= row["p99_net"]
            <= row["max_net"]
        )
        for percentile in (50, 90, 99):
            assert (
                bisect_left(net_amounts, row[f"p{percentile}_net"])
                <= (percentile + 0.5) / 100 * len(net_amounts) + 1
            )
            assert (
                bisect_right(net_amounts, row[f"p{percentile}_net"])
                >= (percentile - 0.5) / 100 * len(net_amounts) - 1
            )


def test_frequent_products(spark, any_dir):
    sql = "SELECT product_id, count(*) AS lines FROM src_order_details WHERE product_id IS NOT NULL GROUP BY ALL"
    exact_counts = {row["product_id"]: row["lines"] for row in run_sql(any_dir, sql)}
    estimates = collect_by_key(
        queries.approx_frequent_products(spark, any_dir),
        "product_id",
        "approx_lines",
        "total_lines",
    )
    assert_frequent_products(estimates, exact_counts)


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = "CASE WHEN id % 1000 = 0 THEN -2 WHEN id % 2100 = 1 THEN -3 WHEN id % 3 = 0 THEN -1 ELSE id END"
    details_df = spark.range(600_000, numPartitions=4).selectExpr(
        f"{product_id_expr} AS product_id"
    )
    estimates = collect_by_key(
        find_frequent_products(details_df), "product_id", "approx_lines", "total_lines"
    )
    assert estimates.keys() == {-1, -2}
    assert_frequent_products(
        estimates,
        collect_by_key(details_df.groupBy("product_id").count(), "product_id", "count"),
    )
