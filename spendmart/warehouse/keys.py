"""Generate consecutive, deterministic surrogate keys without a single-task bottleneck."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.operators.ordered import with_global_row_number
from spendmart.storage.table import Table, TableSpec


def assign_surrogate_keys(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` not yet in ``table``, numbered in natural key order after its highest surrogate key."""
    natural_key_cols = list(table.spec.key)
    new_rows = df.join(
        table.read().select(*natural_key_cols), natural_key_cols, "left_anti"
    )
    return with_global_row_number(
        new_rows, natural_key_cols, table.spec.counter, after=table.version.highest_key
    )


def key_map_spec(entity: str) -> TableSpec:
    """Return the spec of an id-to-surrogate-key mapping table, for dimensions whose attributes are stored elsewhere."""
    return TableSpec(
        f"{entity}_keys",
        "id bigint, key bigint, assigned_in_load int",
        key=["id"],
        counter="key",
    )


def extend_key_map(table: Table, source_df: DataFrame) -> None:
    """Assign a surrogate key to each new ``id`` in ``source_df``. Existing keys never change."""
    load_id = table.marks.get("load", 0) + 1
    new_keys = assign_surrogate_keys(table, source_df.select("id").distinct())
    table.append(new_keys.withColumn("assigned_in_load", F.lit(load_id)), load=load_id)


def number_lines_by_arrival(order_details: DataFrame) -> DataFrame:
    """Number order lines by arrival time, so later arrivals never change the keys of earlier ones."""
    lines = order_details.selectExpr("id AS line_id", "order_id", "received_at")
    return with_global_row_number(
        lines, ["received_at", "line_id"], "order_line_key"
    ).drop("received_at")
