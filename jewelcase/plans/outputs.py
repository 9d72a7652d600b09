"""Output locations for the predefined queries."""

from pyspark.sql import SparkSession

from jewelcase.scratch import create_scratch_folder
from jewelcase.sources.store import Store
from jewelcase.sources.tables import Tables


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or f"{create_scratch_folder(spark, 'query')}/output"


def create_empty_store(spark: SparkSession, output: str | None) -> Store:
    return Store(spark, resolve_output_folder(spark, output))


def create_seeded_store(tables: Tables, output: str | None) -> Store:
    """Create a store seeded with the catalogue in ``tables``, without modifying the source."""
    store = create_empty_store(tables.spark, output)
    store.adopt(tables)
    return store
