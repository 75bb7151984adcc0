"""Operators for change data capture (CDC) logs of full row images, which may be late, duplicated or simultaneous.

The images of an id are applied in order of ``changed_at``, then ``change_id``. Its row in the initial snapshot has
nulls in both columns, so it sorts before every change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.operators.frames import union_all
from spendmart.operators.ordered import (
    lead_value,
    last_non_null,
    lag_value,
    row_number,
    with_window_measures,
)


def log_position() -> Column:
    """Return the sort key that defines the order in which row images are applied."""
    return F.struct("changed_at", "change_id")


def union_snapshot_and_log(snapshot: DataFrame, change_log: DataFrame) -> DataFrame:
    """Union the initial snapshot and the change log into one DataFrame of row images."""
    return union_all([change_log, snapshot.drop("received_at")])


def get_latest_images(images: DataFrame) -> DataFrame:
    """Return the latest image for each id. Uses an aggregation, so hot keys are reduced before the shuffle."""
    return _get_latest_per_key(images, ["id"])


def deduplicate_images(images: DataFrame) -> DataFrame:
    """Deduplicate images by ``id`` and ``changed_at``, keeping the one with the highest ``change_id``."""
    return _get_latest_per_key(images, ["id", "changed_at"])


def build_current_snapshot(snapshot: DataFrame, change_log: DataFrame) -> DataFrame:
    """Apply the change log to the initial snapshot. ``change_id`` is null for rows that never changed."""
    upserts = get_latest_images(change_log)
    if "deleted" in change_log.columns:
        upserts = upserts.filter("NOT deleted").drop("deleted")
    return union_snapshot_and_log(
        snapshot.join(change_log.select("id"), "id", "left_anti"), upserts
    )


def versions(
    images: DataFrame, tracked_cols: Sequence[str], hot_groups: list[int]
) -> DataFrame:
    """Build SCD Type 2 history from row images, starting a new version whenever any of ``tracked_cols`` changes.

    ``hot_groups`` is the result of :func:`spendmart.operators.ordered.find_hot_groups` for the ``id`` column.
    """
    key_cols, order = ["id"], ["changed_at"]
    states = deduplicate_images(
        images.select(
            "id", "changed_at", "change_id", F.struct(*tracked_cols).alias("state")
        )
    )
    state_changes = (
        with_window_measures(
            states, key_cols, order, hot_groups, before=lag_value("state")
        )
        .filter("NOT before <=> state")
        .drop("before")
    )
    return with_window_measures(
        state_changes,
        key_cols,
        order,
        hot_groups,
        version=row_number(),
        valid_to=lead_value("changed_at"),
    ).select(
        "id",
        F.col("version").cast("int"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def join_as_of(
    events: DataFrame,
    images: DataFrame,
    join_key: str,
    timestamp_col: str,
    value_cols: Sequence[str],
    hot_groups: list[int] | None = None,
    inputs_materialized: bool = False,
) -> DataFrame:
    """Add an ``image`` struct of the ``value_cols`` for ``join_key`` as of ``timestamp_col``, or null if there is none.

    A range join on validity intervals would compare every event of an id with every one of its changes. Instead, both
    are sorted into one timeline and the latest image is forward-filled, which costs only a sort. Set
    ``inputs_materialized`` if both DataFrames are plain file scans, to avoid materializing them again.
    """
    changes = images.select(
        F.col("id").alias(join_key),
        F.col("changed_at").alias(timestamp_col),
        F.lit(False).alias("_is_event"),
        F.col("change_id").alias("_turn"),
        F.struct(*value_cols).alias("_image"),
    )
    # Events with the same timestamp may be in any order; salting lets a long run of them be split across slices.
    salted_events = events.withColumns(
        {"_is_event": F.lit(True), "_turn": F.xxhash64(*events.columns) % 1024}
    )
    order = [timestamp_col, "_is_event", "_turn"]
    timeline = with_window_measures(
        union_all([salted_events, changes]),
        [join_key],
        order,
        hot_groups,
        inputs_materialized,
        image=last_non_null("_image"),
    )
    return timeline.filter("_is_event").select(*events.columns, "image")


def _get_latest_per_key(images: DataFrame, key_cols: list[str]) -> DataFrame:
    value_cols = [name for name in images.columns if name not in key_cols]
    return (
        images.groupBy(*key_cols)
        .agg(F.max_by(F.struct(*value_cols), log_position()).alias("row"))
        .select(*key_cols, "row.*")
    )
