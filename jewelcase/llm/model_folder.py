"""Distribute a model's hash array files and memory-map them on workers."""

from dataclasses import dataclass

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from jewelcase.llm.hash_arrays import HashTable, MemoryMappedTable
from jewelcase.sources.folders import mounted_path


@dataclass(frozen=True)
class ModelFolder:
    """A shared model folder. If it is mounted, workers memory-map its files directly.

    Otherwise Spark downloads the files once per executor, and workers memory-map the local copy.
    """

    uri: str

    def publish(self, spark: SparkSession, table: HashTable) -> None:
        if not mounted_path(self.uri):
            for shard in range(table.shards):
                spark.sparkContext.addFile(f"{self.uri}/{table.file_name(shard)}")

    def mapped(self, table: HashTable) -> MemoryMappedTable:
        return MemoryMappedTable(
            table, mounted_path(self.uri) or SparkFiles.getRootDirectory()
        )
