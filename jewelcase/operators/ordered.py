"""Skew-tolerant window functions.

A standard window processes each group in one task. Here, skewed groups are range-partitioned into
slices. Each slice is windowed independently, then adjusted using aggregates of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from jewelcase.operators.skew import (
    SLICE_COLUMN,
    lookup,
    slice_by_range,
    split_hot_groups,
)
from jewelcase.scratch import materialize

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
POSITION_BITS = 33


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so it can be computed per slice."""

    within_slice: Callable[[WindowSpec], Column]
    summarise_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def running_sum(column: Column | str) -> WindowMeasure:
    """Return the cumulative sum, including the current row. The column must not contain nulls."""
    return WindowMeasure(
        within_slice=lambda window: F.sum(column).over(_cumulative_frame(window, 0)),
        summarise_slice=lambda sort_key: F.sum(column),
        across_slices=lambda slice_sum, window: F.sum(slice_sum).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda local_sum, preceding_sum: local_sum
        + F.zeroifnull(preceding_sum),
    )


def running_max(column: str) -> WindowMeasure:
    """Return the cumulative maximum, including the current row."""
    return WindowMeasure(
        within_slice=lambda window: F.max(column).over(_cumulative_frame(window, 0)),
        summarise_slice=lambda sort_key: F.max(column),
        across_slices=lambda slice_max, window: F.max(slice_max).over(
            _cumulative_frame(window, -1)
        ),
        combine=F.greatest,
    )


def row_number() -> WindowMeasure:
    return running_sum(F.lit(1))


def last_non_null(column: str) -> WindowMeasure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        within_slice=lambda window: F.last(column, True).over(
            _cumulative_frame(window, 0)
        ),
        summarise_slice=lambda sort_key: F.max_by(
            column, F.when(F.isnotnull(column), sort_key)
        ),
        across_slices=lambda last, window: F.last(last, True).over(
            _cumulative_frame(window, -1)
        ),
    )


def previous_value(column: str) -> WindowMeasure:
    """Return the ``lag`` of a column, which must not contain nulls."""
    return WindowMeasure(
        within_slice=lambda window: F.lag(column).over(window),
        summarise_slice=lambda sort_key: F.max_by(column, sort_key),
        across_slices=lambda last, window: F.lag(last).over(window),
    )


def next_value(column: str) -> WindowMeasure:
    """Return the ``lead`` of a column, which may be null only in a group's first row."""
    return WindowMeasure(
        within_slice=lambda window: F.lead(column).over(window),
        summarise_slice=lambda sort_key: F.min_by(column, sort_key),
        across_slices=lambda first, window: F.lead(first).over(window),
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order_by``.

    The sort is ascending, with nulls first. Detecting skewed groups takes an extra pass over
    ``df``, so materialize it if it is expensive to compute.
    """
    split = split_hot_groups(df, keys)
    non_skewed = _apply_window_measures(split.ordinary, keys, order_by, measures)
    if split.hot is None:
        return non_skewed

    slice_keys = [*keys, SLICE_COLUMN]
    sliced = slice_by_range(split.hot, [*keys, *order_by], split.hot_rows)
    slice_summaries = sliced.rows.groupBy(*slice_keys).agg(
        *(
            m.summarise_slice(F.struct(*order_by)).alias(name)
            for name, m in measures.items()
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    carry_values = slice_summaries.select(
        *slice_keys,
        *(
            m.across_slices(F.col(n), slice_window).alias(f"carried_{n}")
            for n, m in measures.items()
        ),
    )
    windowed = _apply_window_measures(sliced.apart(), slice_keys, order_by, measures)
    skewed = lookup(windowed, carry_values, slice_keys, match_nulls=True)
    combined_cols = (
        m.combine(F.col(n), F.col(f"carried_{n}")).alias(n) for n, m in measures.items()
    )
    return non_skewed.unionByName(skewed.select(*df.columns, *combined_cols))


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Sort a DataFrame globally and prepend a column of consecutive row numbers starting at 1.

    The sorted range partitions are materialized, and only their row counts are collected. The
    result stays sorted, so it can be written as text without sorting again.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    row_num = offset_array[partition_id] + F.col(output_col).bitwiseAND(
        (1 << POSITION_BITS) - 1
    )
    return sorted_df.withColumn(output_col, row_num).select(output_col, *df.columns)


def _apply_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.select(
        "*", *(m.within_slice(window).alias(name) for name, m in measures.items())
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
