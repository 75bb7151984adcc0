"""Skew-tolerant window functions: row numbers, running sums, lag and lead over groups of any size.

A Spark window sorts each group in a single task, and an unpartitioned window does so for the whole table. These
operators return the same results without that bottleneck. Groups too large for one task are range-partitioned into
consecutive slices, each slice is windowed independently, and a one-row summary per slice carries values across slices.

The sort order must be unique within each group, so end it with a unique tiebreaker column.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendmart.session import get_shuffle_partitions
from spendmart.storage.scratch import materialize

# Minimum row count of a hot group; smaller groups are not worth slicing.
HOT_GROUP_MIN_ROWS_CONF = "spark.spendmart.hotGroupMinRows"
_DEFAULT_HOT_GROUP_MIN_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_GROUP = 500

_SLICE = "_slice"
_POSITION = "_position"
_GROUP = "_group"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so that it can be computed per slice.

    ``within`` evaluates the function over one slice. ``summary`` aggregates a slice to one value. ``carried`` computes
    each slice's carry-over value from the group's summaries. ``combine`` merges the ``within`` and ``carried`` results.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(
        within=lambda rows: F.row_number().over(rows).cast("bigint"),
        summary=lambda: F.count("*"),
        carried=_sum_preceding_slices,
        combine=_add_carry,
    )


def running_sum(col: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum of ``col`` through the current row. ``col`` must not be null."""
    return WindowMeasure(
        within=lambda rows: F.sum(col).over(rows.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=lambda: F.sum(col),
        carried=_sum_preceding_slices,
        combine=_add_carry,
    )


def group_sum(col: Column | str) -> WindowMeasure:
    """Return a measure for the sum of ``col`` over the whole group."""
    return WindowMeasure(
        within=lambda rows: F.sum(col).over(rows.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda: F.sum(col),
        carried=lambda summary, slices: F.sum(summary).over(
            slices.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda within, carried: carried,
    )


def lag_value(col: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's ``col``, or null in the group's first row. ``col`` must not be null."""
    return WindowMeasure(
        within=lambda rows: F.lag(col).over(rows),
        summary=lambda: F.max_by(col, _POSITION),
        carried=lambda summary, slices: F.lag(summary).over(slices),
        combine=F.coalesce,
    )


def lead_value(col: Column | str) -> WindowMeasure:
    """Return a measure for the next row's ``col``, or null in the group's last row. ``col`` must not be null."""
    return WindowMeasure(
        within=lambda rows: F.lead(col).over(rows),
        summary=lambda: F.min_by(col, _POSITION),
        carried=lambda summary, slices: F.lead(summary).over(slices),
        combine=F.coalesce,
    )


def last_non_null(col: Column | str) -> WindowMeasure:
    """Return a measure that forward-fills ``col`` with its last non-null value within the group."""
    return WindowMeasure(
        within=lambda rows: F.last(col, ignorenulls=True).over(
            rows.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda: F.max_by(col, F.when(F.isnotnull(col), F.col(_POSITION))),
        carried=lambda summary, slices: F.last(summary, ignorenulls=True).over(
            slices.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=F.coalesce,
    )


def with_window_measures(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    hot_groups: list[int] | None = None,
    is_materialized: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by ``group_cols`` (if any) and sorted by ``order``.

    With ``group_cols``, an extra scan of ``rows`` detects hot groups. If ``rows`` is expensive to compute, materialize
    it, or pass ``hot_groups`` from running :func:`find_hot_groups` on a cheaper DataFrame with the same keys. Set
    ``is_materialized`` if ``rows`` is a plain file scan, to avoid materializing it again.
    """
    if not group_cols:
        return _apply_sliced_windows(rows, group_cols, order, measures)
    hot_groups = find_hot_groups(rows, group_cols) if hot_groups is None else hot_groups
    if not hot_groups:
        return _apply_group_windows(rows, group_cols, order, measures)
    # Materialize the input because it is read three times: for regular groups, range boundaries and slices.
    rows = rows if is_materialized else materialize(rows)
    is_hot = F.xxhash64(*group_cols).isin(hot_groups)
    regular_df = _apply_group_windows(rows.filter(~is_hot), group_cols, order, measures)
    return regular_df.unionByName(
        _apply_sliced_windows(rows.filter(is_hot), group_cols, order, measures)
    )


def with_global_row_number(
    rows: DataFrame, order: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in ``order``, starting at ``after + 1``, using a single shuffle."""
    sliced_df = _materialize_sorted_slices(rows.repartitionByRange(*order), order)
    slice_stats = (
        sliced_df.groupBy(_SLICE).agg(F.count("*"), F.min(_POSITION)).collect()
    )
    offsets = [0] * (max((stats[0] for stats in slice_stats), default=0) + 1)
    for slice_id, row_count, first_position in sorted(slice_stats):
        offsets[slice_id] = after + 1 - first_position
        after += row_count
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return sliced_df.withColumn(
        output_col, F.col(_POSITION) + offset_array[F.col(_SLICE)]
    ).drop(_SLICE, _POSITION)


def find_hot_groups(rows: DataFrame, group_cols: Sequence[str]) -> list[int]:
    """Return the key hashes of groups that are larger than an average shuffle partition.

    The result size is bounded by the partition count. Group sizes are estimated from a sample; an inaccurate estimate
    only changes how a group is computed, never its result.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    min_rows = int(
        rows.sparkSession.conf.get(
            HOT_GROUP_MIN_ROWS_CONF, str(_DEFAULT_HOT_GROUP_MIN_ROWS)
        )
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / min_rows)
    sample_counts = (
        rows.select(F.xxhash64(*group_cols).alias(_GROUP))
        .sample(fraction, seed=0)
        .rollup(_GROUP)
        .count()
    )
    largest_groups = (
        sample_counts.filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .limit(num_partitions + 1)
    )
    group_sizes = dict(largest_groups.collect())
    sample_size = group_sizes.pop(None, 0)
    return [
        group_hash
        for group_hash, size in group_sizes.items()
        if size * num_partitions > sample_size
    ]


def _materialize_sorted_slices(
    partitioned_df: DataFrame, order: SortOrder
) -> DataFrame:
    """Sort each range partition into a slice and materialize it, since Spark resamples range boundaries per job."""
    position_cols = {
        _SLICE: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned_df.sortWithinPartitions(*order).withColumns(position_cols)
    )


def _apply_group_windows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _apply_sliced_windows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    sort_keys = [*group_cols, *order]
    if group_cols:
        # Set the partition count explicitly: Spark would coalesce slices by byte size, and hot groups compress well.
        partitioned_df = rows.repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *sort_keys
        )
    else:
        partitioned_df = rows.repartitionByRange(*sort_keys)
    sliced_df = _materialize_sorted_slices(
        partitioned_df.withColumn(
            _GROUP, F.struct(*group_cols) if group_cols else F.lit(0)
        ),
        sort_keys,
    )

    # Safe to broadcast: one row per slice and hot group, so at most twice the number of shuffle partitions.
    summaries = sliced_df.groupBy(_GROUP, _SLICE).agg(
        *(m.summary().alias(name) for name, m in measures.items())
    )
    summary_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    carry_df = summaries.select(
        _GROUP,
        _SLICE,
        *(
            m.carried(F.col(name), summary_window).alias(f"_carried_{name}")
            for name, m in measures.items()
        ),
    )

    slice_window = Window.partitionBy(_GROUP, _SLICE).orderBy(_POSITION)
    windowed_df = sliced_df.withColumns(
        {name: measure.within(slice_window) for name, measure in measures.items()}
    )
    return windowed_df.join(F.broadcast(carry_df), [_GROUP, _SLICE]).select(
        *rows.columns,
        *(
            m.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, m in measures.items()
        ),
    )


def _sum_preceding_slices(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(*_PRECEDING_FRAME))


def _add_carry(within: Column, carried: Column) -> Column:
    return F.coalesce(within + carried, within)
