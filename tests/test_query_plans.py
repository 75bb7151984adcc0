"""Check physical plan properties that query results on small tables cannot reveal."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from spendmart.functions.dates import is_in_dates
from spendmart.operators.frames import join_aggregate
from spendmart.reports import summaries
from spendmart.warehouse.star import SourceStarSchema, StoredStarSchema
from tests.support import settings

# Disable auto-broadcast and lower the AQE skew thresholds so that tiny tables are joined like very large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
}


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df: DataFrame) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return execute_and_explain


def test_hot_order_and_product_keys_use_skew_joins(
    spark, odd_sources, final_plan, tmp_path
):
    odd_sources.order_details.repartition(8).write.parquet(str(tmp_path / "lines"))
    details = spark.read.parquet(str(tmp_path / "lines"))
    star = SourceStarSchema(odd_sources)
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = final_plan(
            star.admit(details, odd_sources.orders, star.products.select("product_id"))
        )
    skew_join_keys = re.findall(r"Join\(skew=true\).*\nLeft keys \[1\]: \[(\w+)", plan)
    assert {"order_id", "product_id"} <= set(skew_join_keys)


def test_join_aggregate_uses_skew_join_for_hot_key(spark, final_plan):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in final_plan(
            join_aggregate(df, df.groupBy("key").count(), "key")
        )


def test_reports_prune_unused_columns(odd_sources, final_plan):
    plan = final_plan(summaries.headline_measures(SourceStarSchema(odd_sources)))
    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert "unit_price" in read_schemas
    assert not re.search("company|product_name|received_at", read_schemas)


def test_fact_lookups_use_partition_pruning_and_predicate_pushdown(
    odd_warehouse, final_plan
):
    predicate = "order_year = 2023 AND order_date_key = 20230105 AND customer_key = 3"
    plan = final_plan(StoredStarSchema(odd_warehouse).fact.filter(predicate))
    assert re.search(r"PartitionFilters: .*order_year#\d+ = 2023", plan)
    assert re.search(
        r"PushedFilters: .*EqualTo\(order_date_key,20230105\).*EqualTo\(customer_key,3\)",
        plan,
    )


def test_distant_dates_are_pushed_down_as_separate_ranges(odd_warehouse, final_plan):
    dates = [date(2022, 1, 5), *(date(2024, 3, day) for day in range(1, 16))]
    filtered = StoredStarSchema(odd_warehouse).calendar.filter(
        is_in_dates("full_date", dates)
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(full_date,2022-01-05\)",
        final_plan(filtered),
    )
    assert filtered.count() == len(dates)
