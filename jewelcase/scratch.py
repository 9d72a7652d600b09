"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from jewelcase.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, setting it on the context if needed.

    Falls back to a temporary folder only in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="jewelcase-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder. It is deleted when the application exits."""
    folder = Folder(spark, get_shared_folder(spark)).child(
        f"{prefix}-{uuid.uuid4().hex}"
    )
    folder.create_for_this_run()
    return folder.uri


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitions and their order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet so Spark has accurate size statistics.

    A checkpoint keeps the plan's size estimate. After an explode that estimate is too low and can
    trigger a broadcast, and in iterative joins it grows so large that query planning stalls.
    """
    folder = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
