"""Pass whole feed files or documents to Python workers in size-limited Arrow batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000
SMALL_BATCH_BYTES = 1_000_000


def map_texts(
    rows: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to rows that contain whole documents.

    Spark's default batch size is so large that off-heap copies can get an executor killed, so this
    lowers the session's batch size unless it has been set explicitly.
    """
    if rows.sparkSession.conf.get(BATCH_BYTES_KEY, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)
    return rows.mapInArrow(function, schema)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Set the Arrow batch size to ``SMALL_BATCH_BYTES`` and restore the previous value on exit.

    A function that processes one document at a time gains nothing from larger batches, and its
    worker's memory use would grow with the input until the batches are full.
    """
    previous_size = spark.conf.get(BATCH_BYTES_KEY, None)
    small_size = str(SMALL_BATCH_BYTES)
    spark.conf.set(BATCH_BYTES_KEY, small_size)
    try:
        yield
    finally:
        # If another thread had already set the small size, that thread restores the original value.
        if previous_size is None:
            spark.conf.unset(BATCH_BYTES_KEY)
        elif previous_size != small_size:
            spark.conf.set(BATCH_BYTES_KEY, previous_size)
