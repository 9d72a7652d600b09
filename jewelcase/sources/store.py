"""Versioned Parquet store with atomic multi-table commits.

Spark commits one table at a time, but readers must never see a CD without its tracks. A job
therefore writes its Parquet files to new folders, then commits one small manifest that lists the
files of all tables::

    LOCATION/data/TABLE/UUID/part-*.parquet
    LOCATION/versions/0000000007.json

Readers see the previous version until the commit, so an interrupted job leaves no visible changes.
Files are immutable and never deleted, so earlier versions stay readable.

Concurrent writes within one application are safe. Concurrent writes from several applications
require a file system where a rename fails if the target exists, which holds for HDFS but not for
object stores.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.operators.skew import filter_by_keys
from jewelcase.schema import TABLES, Table
from jewelcase.session import run_concurrently
from jewelcase.sources.folders import Folder
from jewelcase.sources.tables import Tables

log = logging.getLogger(__name__)


class ConcurrentUpdateError(RuntimeError):
    """Every commit attempt conflicted with another job. Nothing was committed; retrying is safe."""


@dataclass(frozen=True)
class Snapshot:
    """One version of all tables. Write methods return an uncommitted draft of the next version."""

    spark: SparkSession
    location: str
    version: int = 0
    schemas: dict[str, str] = field(
        default_factory=lambda: {t.name: t.ddl for t in TABLES}
    )
    paths: dict[str, list[str]] = field(default_factory=dict)
    finished_runs: dict[str, int] = field(default_factory=dict)
    summary: dict[str, int] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.schemas

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table, self.paths.get(table, []))

    def get(self, table: str, schema: str) -> DataFrame:
        """Return a table, or an empty DataFrame with ``schema`` if it does not exist yet."""
        return replace(self, schemas={table: schema} | self.schemas)[table]

    def catalog(self) -> Catalog:
        return Catalog.build(lambda table: self[table.name])

    def has_finished(self, run_id: str | None, step: int = 0) -> bool:
        return self.finished_runs.get(run_id, -1) >= step

    def append(self, **tables: DataFrame) -> Snapshot:
        """Append rows to tables, creating any that are missing. The writes run concurrently."""
        schemas = {name: df.schema.toNullable().toDDL() for name, df in tables.items()}
        folders = {name: f"data/{name}/{uuid.uuid4().hex}" for name in tables}
        writes = [
            partial(tables[n].write.parquet, self._absolute(folders[n])) for n in tables
        ]
        run_concurrently(self.spark, writes)
        paths = {name: [*self.paths.get(name, []), folders[name]] for name in tables}
        return replace(self, schemas=schemas | self.schemas, paths=self.paths | paths)

    def just_appended(self, table: str) -> DataFrame:
        """Read back the rows written by the most recent append to a table."""
        return self._read(table, self.paths[table][-1:])

    def overwrite(self, **tables: DataFrame) -> Snapshot:
        return replace(self, paths=self.paths | dict.fromkeys(tables, [])).append(
            **tables
        )

    def take_out(
        self, keys_by_table: dict[str, DataFrame]
    ) -> tuple[Snapshot, *tuple[DataFrame, ...]]:
        """Detach each table's files that may contain the given keys, for a copy-on-write update.

        Returns a draft without those files, followed by each table's rows from those files. A small
        change thus rewrites a few files instead of the whole table. Rows are matched on the columns
        of each keys DataFrame.
        """
        retained_paths, affected_dfs = {}, []
        for table, (affected_files, unaffected_files) in self._split_files(
            keys_by_table
        ).items():
            retained_paths[table] = unaffected_files
            affected_dfs.append(self._read(table, affected_files))
        return replace(self, paths=self.paths | retained_paths), *affected_dfs

    def rows_not_shared_with(self, other: Snapshot) -> Catalog:
        """Return the catalogue rows from files not in ``other``. All remaining rows are in both."""

        def read_unshared_files(table: Table) -> DataFrame:
            files = set(self[table.name].inputFiles()) - set(
                other[table.name].inputFiles()
            )
            return self._read(
                table.name, [self._relative(uri) for uri in sorted(files)]
            )

        return Catalog.build(read_unshared_files)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Tag audit rows with the version that this draft will be committed as."""
        return df.withColumn("version", F.lit(self.version + 1))

    def latest_entries(self, audit_table: str) -> DataFrame:
        """Return the audit table rows tagged with this snapshot's version."""
        return self[audit_table].where(F.col("version") == self.version).drop("version")

    def noting(self, **counts: int) -> Snapshot:
        """Return a draft with ``counts`` recorded in the manifest's commit summary."""
        return replace(self, summary=self.summary | counts)

    def _split_files(
        self, keys_by_table: dict[str, DataFrame]
    ) -> dict[str, tuple[list[str], list[str]]]:
        """Split each table's files into those that may contain any of its keys and the rest.

        All tables are scanned in one query, so that Spark computes shared keys only once.
        """
        affected_files = {}
        unaffected_files = {}
        match_dfs = []
        for table, keys_df in keys_by_table.items():
            df = self[table]
            files = {urlsplit(uri).path: self._relative(uri) for uri in df.inputFiles()}
            if len(files) <= 1:
                affected_files[table], unaffected_files[table] = (
                    list(files.values()),
                    {},
                )
                continue
            affected_files[table], unaffected_files[table] = [], files
            file_keys_df = df.selectExpr(*keys_df.columns, "_metadata.file_path AS uri")
            match_dfs.append(
                filter_by_keys(file_keys_df, keys_df, keys_df.columns).select(
                    F.lit(table), "uri"
                )
            )
        if match_dfs:
            for table, uri in reduce(DataFrame.union, match_dfs).distinct().collect():
                affected_files[table].append(
                    unaffected_files[table].pop(urlsplit(uri).path)
                )
        return {
            table: (affected_files[table], list(unaffected_files[table].values()))
            for table in keys_by_table
        }

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schemas[table]).limit(0)
        return self.spark.read.schema(self.schemas[table]).parquet(
            *map(self._absolute, paths)
        )

    def _relative(self, uri: str) -> str:
        """Make a path inside the store relative to its root, so that the store can be moved."""
        path = unquote(uri).replace(":///", ":/", 1)
        return path.removeprefix(f"{self.location}/")

    def _absolute(self, path: str) -> str:
        return path if urlsplit(path).scheme else f"{self.location}/{path}"


class Store:
    """The committed versions at one location. A new location starts as an empty catalogue."""

    MANIFEST_FIELDS = ("version", "schemas", "paths", "finished_runs", "summary")
    MAX_ATTEMPTS = 5

    def __init__(self, spark: SparkSession, location: str):
        root = Folder(spark, location)
        self.spark = spark
        self.location = root.uri
        self._versions = root.child("versions")
        self._last_seen = 0

    def latest(self) -> Snapshot:
        """Return the latest snapshot.

        Manifests are listed only once; later calls probe forward from the last version seen.
        """
        version = self._last_seen
        if not version and (name := self._versions.last_name("*.json")):
            version = int(name.removesuffix(".json"))
        while self._versions.last_name(_version_file_name(version + 1)):
            version += 1
        self._last_seen = version
        return self.at(version)

    def at(self, version: int) -> Snapshot:
        manifest = (
            json.loads(self._versions.read_text(_version_file_name(version)))
            if version
            else {}
        )
        return Snapshot(self.spark, self.location, **manifest)

    def update(
        self,
        update_fn: Callable[[Snapshot], Snapshot],
        run_id: str | None = None,
        step: int = 0,
    ) -> Snapshot:
        """Apply ``update_fn`` to the latest snapshot and commit the draft that it returns.

        A ``run_id`` is committed with the data and makes the update idempotent: if that run has
        already finished this ``step``, for example before a crash between commit and exit, the call
        is a no-op. If another job commits first, ``update_fn`` is retried on that job's version.
        """
        for _ in range(self.MAX_ATTEMPTS):
            base = self.latest()
            if base.has_finished(run_id, step):
                log.info(
                    "Step %d of %s is already published in %s",
                    step,
                    run_id,
                    self.location,
                )
                return base
            finished_runs = base.finished_runs | ({run_id: step} if run_id else {})
            draft = replace(
                update_fn(replace(base, summary={})), finished_runs=finished_runs
            )
            try:
                return self._publish(replace(draft, version=base.version + 1))
            except FileExistsError:
                log.warning("Another job published version %d first", base.version + 1)
        raise ConcurrentUpdateError(f"Other jobs keep publishing to {self.location}")

    def adopt(self, tables: Tables) -> Snapshot:
        """Initialise from existing ``cd``, ``disc`` and ``track`` tables without copying them.

        The store only reads their files, which must not change afterwards. Repeating the call is a
        no-op.
        """

        def register_tables(base: Snapshot) -> Snapshot:
            if base.version:
                raise ValueError(f"{self.location} already holds another catalogue")
            paths = {
                t.name: [Folder(self.spark, tables.path(t.name)).uri] for t in TABLES
            }
            return replace(base, paths=paths)

        return self.update(register_tables, run_id=f"adopt {tables.folder}")

    def _publish(self, snapshot: Snapshot) -> Snapshot:
        manifest = {name: getattr(snapshot, name) for name in self.MANIFEST_FIELDS}
        self._versions.create_text(
            _version_file_name(snapshot.version), json.dumps(manifest, indent=1)
        )
        log.info(
            "Published %s version %d: %s",
            self.location,
            snapshot.version,
            snapshot.summary,
        )
        return snapshot


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"
