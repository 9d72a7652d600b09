"""Utilities for handling data skew caused by hot keys, such as a best seller's ASIN."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.scratch import materialize

MAX_GROUP_ROWS_KEY = "spark.jewelcase.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000
MAX_BROADCAST_BYTES_KEY = "spark.jewelcase.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 16 << 20
ROW_BYTES = 64
SLICE_COLUMN = "slice_no"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process sequentially."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def broadcast_if_small(df: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Estimate a materialized DataFrame's size and add a broadcast hint if it is within the limit.

    Otherwise joins shuffle it. ``extra_bytes`` is the size of a row's strings and arrays.
    """
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    row_bytes = (
        F.lit(ROW_BYTES)
        if extra_bytes is None
        else F.zeroifnull(extra_bytes) + ROW_BYTES
    )
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, whose join keys are not.

    Adaptive query execution splits a skewed join partition only if both sides are shuffled for that
    join alone. It cannot do so when ``lookup_df`` was just aggregated by the join key, or when the
    result is grouped by it. A null-safe join has its own partitioning, so it can always be split.
    """
    key_aliases = {key: f"looked_up_{key}" for key in join_keys}
    lookup_df = lookup_df if match_nulls else lookup_df.dropna(subset=list(join_keys))
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``batch_df``, using a null-safe semi-join.

    An outer join or anti-join with a large table shuffles that table, however small the batch.
    Pre-filtering the table avoids that shuffle, because Spark can broadcast a small batch's keys.
    """
    return lookup(
        df, batch_df.select(*keys).distinct(), keys, "left_semi", match_nulls=True
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, so that Spark does not coalesce the small input partitions."""
    spark = df.sparkSession
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)


def repartition_by_row_count(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by high-cardinality keys, counting the rows first to bound the partition size.

    Grouping by ``keys`` then skips map-side partial aggregation, which would hold a whole input
    split in memory without reducing the shuffle.
    """
    spark = df.sparkSession
    min_partitions = math.ceil(df.count() / max_group_rows(spark))
    return df.repartition(
        max(min_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def aggregate_by_struct(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Run ``groupBy(key).agg(...)`` for sort-based aggregates, which are slow on a struct key.

    Grouping by a hash ahead of the key avoids nearly all struct comparisons.
    """
    return (
        df.groupBy(F.xxhash64(key).alias("key_hash"), key)
        .agg(*agg_exprs)
        .drop("key_hash")
    )


@dataclass(frozen=True)
class SkewSplit:
    """Rows split into ordinary groups and hot groups, which are too large for one task.

    ``hot_rows`` is the total row count of the hot groups.
    """

    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_rows: int = 0


def split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    at_most: float = math.inf,
    group_sizes_df: DataFrame | None = None,
) -> SkewSplit:
    """Count the rows per key, including null keys, and split off the oversized groups.

    The hot keys stay in a DataFrame, so there may be any number of them. ``at_most`` lowers the
    session's row limit for an ordinary group. To avoid scanning ``df`` here, pass precomputed
    counts as ``group_sizes_df``, with the key columns and a ``size`` column.
    """
    max_rows = min(max_group_rows(df.sparkSession), at_most)
    hashed_df = df.withColumn("key_hash", F.xxhash64(*keys))
    if group_sizes_df is None:
        group_sizes_df = hashed_df.groupBy("key_hash").agg(F.count("*").alias("size"))
    else:
        group_sizes_df = group_sizes_df.select(
            F.xxhash64(*keys).alias("key_hash"), "size"
        )
    oversized_df = materialize(group_sizes_df.where(F.col("size") > max_rows))
    if not (hot_row_count := oversized_df.agg(F.sum("size")).first()[0]):
        return SkewSplit(df)
    hot_keys_df = broadcast_if_small(oversized_df.select("key_hash"))
    ordinary_df, hot_df = (
        lookup(hashed_df, hot_keys_df, ["key_hash"], how).drop("key_hash")
        for how in ("left_anti", "left_semi")
    )
    return SkewSplit(ordinary_df, hot_df, hot_row_count)


@dataclass(frozen=True)
class RangeSlices:
    """Rows assigned to ``count`` evenly sized slices, identified by ``SLICE_COLUMN``."""

    rows: DataFrame
    count: int

    def apart(self) -> DataFrame:
        """Put each slice in its own partition, ready for a per-slice window or aggregation.

        Otherwise Spark would hash several slices to the same partition, or coalesce small ones.
        """
        return self.rows.repartitionById(self.count, SLICE_COLUMN)


def slice_by_range(
    df: DataFrame, order_by: Sequence[str], row_count: int
) -> RangeSlices:
    """Range-partition ``df`` into slices by the ``order_by`` columns.

    Spark picks the boundaries by sampling, so the result is materialized to keep them consistent
    across readers.
    """
    spark = df.sparkSession
    min_slices = math.ceil(row_count / max_group_rows(spark))
    num_slices = max(min_slices, spark.sparkContext.defaultParallelism)
    sliced_df = df.repartitionByRange(num_slices, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    return RangeSlices(materialize(sliced_df), num_slices)
