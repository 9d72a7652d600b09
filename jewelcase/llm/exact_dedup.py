"""Sort-based exact deduplication of texts.

The normalized bytes are range-partitioned using sampled bounds. Spark's external sort makes equal
texts adjacent within each partition, and every row is compared in full with the previous one.
Equality is never decided by a hash. Only DataFrame functions are used, and the texts are shuffled
once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jewelcase.llm import frames
from jewelcase.operators.skew import broadcast_if_small, lookup
from jewelcase.scratch import materialize_as_table

SAMPLES_PER_RANGE = 40
_RUN_KEY = ["range_no", "run_no"]


def remove_whitespace(text: Column) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), frames.WHITE_SPACE, text
    )


def find_exact_duplicates(
    docs: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Group the ``doc_id, text`` rows whose texts are equal after removing whitespace.

    Each group keeps the row with the longest original text, breaking ties by the smallest id.
    Returns for every row ``doc_id, keep_id, group_size, kept, text_sha256`` (of the normalized
    text) and ``row_hash``. ``num_partitions`` defaults to the session's shuffle partitions and
    affects only the execution plan.

    Null text is treated as empty, so it equals any blank text. Null ids sort last. Repeated rows
    are counted individually, and exactly one row per group is kept. Other columns are ignored;
    empty input returns an empty DataFrame.
    """
    num_partitions = num_partitions or frames.shuffle_partitions(docs.sparkSession)
    range_bounds = _sample_range_bounds(docs, num_partitions)

    def get_partition_id(salt: Column) -> Column:
        return frames.bucketize(F.concat("locator", salt), range_bounds, "string")

    bucketed_df = _normalize_docs(docs).withColumns(
        {
            "range_no": get_partition_id(F.col("salt")),
            "is_divided": get_partition_id(F.lit("")) != get_partition_id(F.lit("~")),
        }
    )
    runs_df = materialize_as_table(
        _runs(bucketed_df.repartitionById(len(range_bounds) + 1, "range_no"))
    )
    merged_runs_df = broadcast_if_small(
        materialize_as_table(_merge_split_runs(runs_df))
    )
    return lookup(runs_df, merged_runs_df, _RUN_KEY, "left").select(
        "doc_id",
        F.when(F.isnull("total"), F.col("head_id"))
        .otherwise(F.col("best_id"))
        .alias("keep_id"),
        F.coalesce("total", "run_size").alias("group_size"),
        (F.col("is_head") & F.coalesce("is_best", F.lit(True))).alias("kept"),
        "text_sha256",
        "row_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    decisions_df = find_exact_duplicates(docs, num_partitions).withColumnRenamed(
        "kept", "copies"
    )
    return frames.replicate_docs(docs, frames.row_hash("text"), decisions_df)


def _normalize_docs(docs: DataFrame) -> DataFrame:
    """Compute each row's normalized bytes and its partition key, ``locator`` plus ``salt``.

    The key must be short because every task holds all range bounds. It consists of the leading
    bytes, a digest that separates texts with a long common prefix, and a salt that spreads a large
    group of duplicates across partitions.
    """
    normalized_df = docs.select(
        "doc_id",
        frames.row_hash("text"),
        F.length(frames.text_or_empty()).alias("length"),
        remove_whitespace(frames.text_or_empty()).cast("binary").alias("content"),
        F.lpad(F.hex(F.xxhash64("doc_id")), 16, "0").alias("salt"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    prefix = F.hex(F.substring("content", 1, 16))
    return normalized_df.withColumn("locator", F.concat_ws(" ", prefix, "text_sha256"))


def _sample_range_bounds(docs: DataFrame, num_partitions: int) -> list[str]:
    """Return up to ``num_partitions - 1`` sorted keys that split a sample of the rows evenly."""
    fraction = min(1.0, SAMPLES_PER_RANGE * num_partitions / max(docs.count(), 1))
    keys_df = _normalize_docs(docs.sample(fraction, seed=0)).select(
        F.concat("locator", "salt").alias("key")
    )
    ntiles_df = keys_df.withColumn(
        "part", F.ntile(num_partitions).over(Window.orderBy("key"))
    )
    bounds_df = (
        ntiles_df.where("part > 1").groupBy("part").agg(F.min("key").alias("key"))
    )
    return sorted({row.key for row in bounds_df.collect()})


def _dedup_order() -> list[Column]:
    return [F.desc("length"), F.asc_nulls_last("doc_id"), F.asc("row_hash")]


def _runs(partitioned_df: DataFrame) -> DataFrame:
    """Sort each partition and label its runs of equal texts. A run's head is its top-ranked row.

    ``content`` is retained only for the head of a run that may continue in another partition.
    """
    content_window = Window.partitionBy("range_no").orderBy("content", *_dedup_order())
    flagged_df = partitioned_df.withColumns(
        {
            "place": F.row_number().over(content_window),
            "is_head": ~F.col("content").eqNullSafe(
                F.lag("content").over(content_window)
            ),
        }
    ).withColumn(
        "content", F.when(F.col("is_head") & F.col("is_divided"), F.col("content"))
    )
    cumulative_window = Window.partitionBy("range_no").orderBy("place")
    run_window = Window.partitionBy(*_RUN_KEY)
    return (
        flagged_df.drop("locator", "salt")
        .withColumn("run_no", F.count_if("is_head").over(cumulative_window))
        .withColumns(
            {
                "head_id": F.max(F.when(F.col("is_head"), F.col("doc_id"))).over(
                    run_window
                ),
                "run_size": F.count("*").over(run_window),
            }
        )
    )


def _merge_split_runs(runs_df: DataFrame) -> DataFrame:
    """Merge runs split across partitions by comparing their head rows, two per range bound."""
    group_window = Window.partitionBy("content").orderBy(*_dedup_order())
    return runs_df.where(F.isnotnull("content")).select(
        *_RUN_KEY,
        F.first("doc_id").over(group_window).alias("best_id"),
        (F.row_number().over(group_window) == 1).alias("is_best"),
        F.sum("run_size").over(Window.partitionBy("content")).alias("total"),
    )
