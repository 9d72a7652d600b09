"""An incremental index of line hashes, stored as levels of sorted runs like an LSM tree.

Each run is a Parquet table bucketed and sorted by hash, so a batch can be sort-merge joined to it
without shuffling the run. Once a level has ``fanout`` runs, they are compacted into one run at the
next level. This keeps both the run count and write amplification logarithmic.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.llm.frames import shuffle_partitions
from jewelcase.sources.folders import Folder

ENTRY_SCHEMA = "line_hash binary, n_docs bigint, owner bigint, batch_no int"


class LineIndex:
    """Tracks each line's owner and counts its documents until the count reaches ``min_docs``.

    The owner is the largest ``doc_id`` in the first batch containing the line. An existing index in
    the folder is resumed with its original ``min_docs`` and ``buckets``. A batch is committed when
    its manifest is written, so an interrupted batch can safely be retried. Compacted runs are
    retained for readers that still reference them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int = 5,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("A compaction needs at least two runs.")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._fanout = fanout
        latest_name = self._folder.last_name("batch-*.json")
        manifest = (
            json.loads(self._folder.read_text(latest_name)) if latest_name else {}
        )
        self.min_docs: int = manifest.get("min_docs", min_docs)
        self.buckets: int = manifest.get(
            "buckets", buckets or shuffle_partitions(spark)
        )
        self.batches: int = manifest.get("batches", 0)
        self.levels: list[list[str]] = manifest.get("levels", [])

    def add(self, lines: DataFrame, batch_no: int | None = None) -> None:
        """Add a batch of ``doc_id, line_hash`` rows. An id must not appear in multiple batches.

        Batches are numbered from 0. An already committed ``batch_no`` is skipped, and one that
        would leave a gap raises ``ValueError``.
        """
        if batch_no is not None and batch_no != self.batches:
            if batch_no > self.batches:
                raise ValueError(
                    f"Batch {self.batches} must be added before batch {batch_no}."
                )
            return
        run = self._write(self.unsettled(lines))
        levels = [*map(list, self.levels), []]
        for level in levels:
            level.append(run)
            if len(level) < self._fanout:
                break
            run = self._write(self._merged(level))
            level.clear()

        levels = levels if levels[-1] else levels[:-1]
        settings = {"min_docs": self.min_docs, "buckets": self.buckets}
        manifest = json.dumps(
            settings | {"batches": self.batches + 1, "levels": levels}
        )
        self._folder.create_text(f"batch-{self.batches:010d}.json", manifest)
        self.batches, self.levels = self.batches + 1, levels

    def unsettled(self, lines: DataFrame) -> DataFrame:
        """Return a batch's index entries, excluding hashes that reached ``min_docs`` in any run."""
        doc_lines = lines.select("line_hash", F.col("doc_id").cast("long")).distinct()
        entries = doc_lines.groupBy("line_hash").agg(
            F.count("*").alias("n_docs"),
            F.max("doc_id").alias("owner"),
            F.lit(self.batches).alias("batch_no"),
        )
        entries = entries.repartition(self.buckets, "line_hash")
        for run in self._runs():
            known_duplicates = self._read(run).where(F.col("n_docs") >= self.min_docs)
            entries = entries.join(
                known_duplicates.hint("merge"), "line_hash", "left_anti"
            )
        return entries

    def repeated(self) -> DataFrame:
        """Return ``line_hash, owner`` for lines that occur in at least ``min_docs`` documents."""
        runs = self._runs()
        entries = (
            self._merged(runs)
            if runs
            else self._spark.createDataFrame([], ENTRY_SCHEMA)
        )
        return entries.where(F.col("n_docs") >= self.min_docs).select(
            "line_hash", "owner"
        )

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[str]) -> DataFrame:
        return reduce(_merge, map(self._read, runs))

    def _write(self, entries: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as table:
            writer.saveAsTable(table, "parquet", path=self._folder.child(run).uri)
        return run

    def _read(self, run: str) -> DataFrame:
        location = self._folder.child(run).uri.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({ENTRY_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        A table is needed because Spark reads bucketing metadata only from its catalog.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merge(some: DataFrame, others: DataFrame) -> DataFrame:
    """Merge two runs into one entry per hash with a full outer join.

    A union followed by groupBy would give incorrect results: Spark 4.1 plans a union of bucketed
    Parquet scans as if it were still bucketed, but executes it by concatenating the tables.
    """
    left, right = (
        run.select("line_hash", F.struct("batch_no", "owner", "n_docs").alias(side))
        for run, side in ((some, "a"), (others, "b"))
    )
    return left.join(right.hint("merge"), "line_hash", "full").selectExpr(
        "line_hash",
        "zeroifnull(a.n_docs) + zeroifnull(b.n_docs) AS n_docs",
        "least(a, b).owner AS owner",
        "least(a, b).batch_no AS batch_no",
    )
