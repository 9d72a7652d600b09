"""DataFrame helpers shared by the corpus operators. None runs Python on the executors.

The operators make decisions on narrow rows and reread the texts only to apply them. Ids may be null
or duplicated, so decisions are joined back on ``doc_id`` and a hash of the evaluated columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.operators import text_batches
from jewelcase.operators.skew import broadcast_if_small, lookup
from jewelcase.scratch import materialize_as_table

WHITE_SPACE = " \t\n\v\f\r"
ROW_KEY = ["doc_id", "row_hash"]
BATCH_BYTES = text_batches.BATCH_BYTES
map_texts = text_batches.map_texts


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(*columns, *map(F.isnull, columns)).alias("row_hash")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucketize(
    value: Column, bounds: Sequence[int] | Sequence[str], data_type: str
) -> Column:
    """Count the ``bounds`` that are at most ``value``, using binary search.

    ``bounds`` must be in ascending order and must not contain commas.
    """
    if not bounds:
        return F.lit(0)
    bounds_array = F.split(F.lit(",".join(map(str, bounds))), ",").cast(
        f"array<{data_type}>"
    )
    strides = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(rank: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, rank + stride - 1) <= value, rank + stride
        ).otherwise(rank)

    return F.aggregate(strides, F.lit(0), advance)


def replicate_docs(
    docs: DataFrame, hash_expr: Column, decisions_df: DataFrame
) -> DataFrame:
    """Drop, keep or replicate each document according to its copy count, preserving all columns.

    ``decisions_df`` has ``doc_id, row_hash, copies`` for each row of ``docs``, and ``hash_expr`` is
    the expression that produced ``row_hash``. Copies are distributed evenly among rows with the
    same ``doc_id`` and ``row_hash``.
    """
    totals_df = decisions_df.groupBy(*ROW_KEY).agg(
        F.count("*").alias("repeats"),
        F.sum(F.col("copies").cast("long")).alias("copies"),
    )
    changes_df = materialize_as_table(totals_df.where("copies <> repeats"))
    keyed_df = docs.select(F.struct("*").alias("row"), "doc_id", hash_expr)

    joined_df = lookup(
        keyed_df, broadcast_if_small(changes_df), ROW_KEY, "left", match_nulls=True
    )
    copy_counts_df = joined_df.selectExpr(
        "row", "coalesce(copies div repeats, 1) AS times"
    )
    uneven_df = changes_df.where("copies % repeats > 0")
    if not uneven_df.isEmpty():
        remainder_df = lookup(
            keyed_df, broadcast_if_small(uneven_df), ROW_KEY, match_nulls=True
        )
        copy_counts_df = copy_counts_df.union(
            remainder_df.dropDuplicates(ROW_KEY).selectExpr("row", "copies % repeats")
        )
    return copy_counts_df.selectExpr(
        "row", "explode(array_repeat(0, int(times)))"
    ).select("row.*")
