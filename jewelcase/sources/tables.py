"""A folder of Parquet tables, each stored as ``NAME.parquet`` and read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jewelcase import schema
from jewelcase.catalog import Catalog

SCHEMAS = {
    **{table.name: table.ddl for table in schema.TABLES},
    **{f"staged_{table.name}": table.staged_ddl for table in schema.TABLES},
    "feed_files": schema.FEED_FILES_SCHEMA,
    "price_changes": schema.PRICE_CHANGES_SCHEMA,
    "delete_requests": schema.DELETE_REQUESTS_SCHEMA,
    "lookup_requests": schema.LOOKUP_REQUESTS_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in one folder. Each may be a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def catalog(self) -> Catalog:
        return Catalog.build(lambda table: self[table.name])

    def staged(self) -> Catalog:
        """Read the staging tables, which hold unvalidated rows from another catalogue."""
        return Catalog.build(lambda table: self[f"staged_{table.name}"])

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a file stream that picks up new files as they are added."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file stream source accepts a single file only if its path is a glob.
        return reader.parquet(self.path(f"{{{name}}}"))


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a DataFrame that reads it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
