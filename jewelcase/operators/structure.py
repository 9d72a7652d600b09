"""Profile the structure of XML files that have no schema.

Each task streams its files and aggregates statistics per path, so paths are shuffled rather than
nodes. A large feed file is split at item boundaries and its chunks are profiled in parallel. Only
the root and its children can span chunks, so only their child counts have to be merged afterwards.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from functools import partial
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jewelcase.operators.skew import lookup, repartition_for_fanout
from jewelcase.operators.text_batches import map_texts, small_batches
from jewelcase.operators.views import union_all
from jewelcase.scratch import materialize, materialize_as_table
from jewelcase.sources import feed
from jewelcase.sources.feed_pieces import (
    CHUNK_COLUMN,
    cut,
    validate_document,
    iter_utf8_bytes,
)
from jewelcase.sources.feed_xml import DOCUMENT_COLUMN


def profile(files_df: DataFrame) -> DataFrame:
    """Return one row per element or attribute ``path`` in the well-formed files, with any root.

    Each row has the ``node_count``, the ``file_count`` and the minimum and maximum occurrences per
    parent (a minimum of 0 means optional). ``empty_count`` and ``max_length`` describe the values
    of attributes and leaf elements. Namespace declarations do not count as attributes.
    """
    profile_or_split = partial(_profile_or_split_files, feed.PIECE_BYTES)
    flagged_df = feed.repartition_if_small(feed.flag_large_files(files_df))
    with small_batches(files_df.sparkSession):
        mapped_df = materialize_as_table(
            map_texts(
                flagged_df, profile_or_split, from_arrow_schema(_PATH_STATS_SCHEMA)
            )
        )
    stats_df = mapped_df.where(F.isnull(CHUNK_COLUMN))
    chunks_df = mapped_df.where(F.isnotnull(CHUNK_COLUMN))
    if not chunks_df.isEmpty():
        stats_df = union_all(stats_df, _aggregate_chunk_stats(chunks_df))
    paths_df = materialize(
        stats_df.groupBy("path").agg(
            F.sum("nodes").alias("node_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.sum("parents").alias("parents"),
            F.min("fewest").alias("fewest"),
            F.max("most").alias("max_per_parent"),
            F.sum("empty").alias("empty_count"),
            F.max("longest").alias("longest"),
        )
    )
    children_df = paths_df.withColumn("parent", F.regexp_replace("path", "/[^/]*$", ""))
    parents_df = paths_df.selectExpr("path AS parent", "node_count AS all_parents")
    return lookup(children_df, parents_df, ["parent"], "left").selectExpr(
        "path",
        "node_count",
        "file_count",
        "if(parents < all_parents, 0, fewest) AS min_per_parent",
        "max_per_parent",
        "empty_count",
        "int(nullif(longest, -1)) AS max_length",
    )


@dataclass
class _PathStats:
    """Statistics for one path in one file.

    ``fewest`` and ``most`` are the min and max occurrences among the ``parents`` with the node.
    """

    nodes: int = 0
    parents: int = 0
    fewest: int = 2**62
    most: int = 0
    empty: int = 0
    longest: int = -1

    def add_siblings(self, count: int) -> None:
        self.nodes += count
        self.parents += 1
        self.fewest, self.most = min(self.fewest, count), max(self.most, count)

    def add_value(self, length: int) -> None:
        self.empty += not length
        self.longest = max(self.longest, length)


# Each row holds either path statistics or a chunk still to be profiled. Within a chunk, children of
# the root (``holder`` 0) and of its nth child (``holder`` n) get only partial counts;
# ``new_holders`` is the number of the root's children that start in the chunk.
_PATH_STATS_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        CHUNK_COLUMN: pa.int32(),
        DOCUMENT_COLUMN: pa.string(),
        "path": pa.string(),
    }
    | dict.fromkeys(
        ["holder", "new_holders", *(f.name for f in fields(_PathStats))], pa.int64()
    )
)


def _aggregate_chunk_stats(chunks_df: DataFrame) -> DataFrame:
    chunk_key = ["file_id", CHUNK_COLUMN]
    with small_batches(chunks_df.sparkSession):
        stats_df = materialize(
            map_texts(
                repartition_for_fanout(chunks_df, *chunk_key),
                _profile_chunks,
                chunks_df.schema,
            )
        )
    partial_counts_df = stats_df.where("holder IS NOT NULL")
    sizes_df = stats_df.groupBy(*chunk_key).agg(F.max("new_holders").alias("size"))
    running_total = F.sum("size").over(
        Window.partitionBy("file_id").orderBy(CHUNK_COLUMN)
    )
    offsets_df = sizes_df.select(
        *chunk_key,
        (running_total - F.col("size") - F.sign(CHUNK_COLUMN)).alias("shift"),
    )
    parent_index = F.expr("if(holder = 0, 0, holder + shift) AS holder")
    merged_df = (
        lookup(partial_counts_df, offsets_df, chunk_key)
        .groupBy("file_id", "path", parent_index)
        .sum("nodes")
    )
    sibling_stats_df = merged_df.toDF("file_id", "path", "holder", "nodes").selectExpr(
        "*",
        "1 AS parents",
        "nodes AS fewest",
        "nodes AS most",
        "0 AS empty",
        "-1 AS longest",
    )
    return union_all(stats_df.where("holder IS NULL"), sibling_stats_df)


def _profile_or_split_files(
    piece_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats_rows = []
        for row_index, file_id in enumerate(batch["file_id"].to_pylist()):
            file_row, file_key = batch.slice(row_index, 1), {"file_id": file_id}
            error_code, root_start = validate_document(file_row)
            if not error_code and file_row["is_large"][0].as_py():
                for chunk_index, chunk in enumerate(
                    cut(iter_utf8_bytes(file_row), root_start, piece_bytes)
                ):
                    yield pa.RecordBatch.from_pylist(
                        [
                            file_key
                            | {CHUNK_COLUMN: chunk_index, DOCUMENT_COLUMN: chunk}
                        ],
                        _PATH_STATS_SCHEMA,
                    )
            elif error_code != "malformed":
                stats_rows += (
                    file_key | stats
                    for stats in _PathProfiler().tallies(iter_utf8_bytes(file_row))
                )
        yield pa.RecordBatch.from_pylist(stats_rows, _PATH_STATS_SCHEMA)


def _profile_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        stats_rows = _PathProfiler(chunk[CHUNK_COLUMN]).tallies(
            [chunk.pop(DOCUMENT_COLUMN).encode()]
        )
        yield pa.RecordBatch.from_pylist(
            [chunk | stats for stats in stats_rows], _PATH_STATS_SCHEMA
        )


class _PathProfiler:
    """Collects per-path statistics in a single pass over a document or one of its chunks."""

    def __init__(self, chunk_index: int | None = None):
        self._is_piece = chunk_index is not None
        self._is_continued = bool(chunk_index)
        self._tallies: dict[str, _PathStats] = defaultdict(_PathStats)
        self._counted: list[dict] = []
        self._open: list[tuple[str, dict[str, int]]] = [("", {})]
        self._text_length = self._holders = 0

    def tallies(self, buffers: Iterable[bytes]) -> list[dict]:
        parser = expat.ParserCreate("utf-8")
        parser.buffer_text = True
        parser.StartElementHandler, parser.EndElementHandler = self._start, self._end
        parser.CharacterDataHandler = self._text
        for buffer in buffers:
            parser.Parse(buffer, False)
        parser.Parse(b"", True)
        self._end("")
        rows = [{"path": path} | vars(stats) for path, stats in self._tallies.items()]
        chunk_metadata = {"new_holders": self._holders - self._is_continued}
        return [row | chunk_metadata for row in rows + self._counted]

    def _began_earlier(self) -> bool:
        """Return whether the element being opened or closed continues from the previous chunk."""
        return self._is_continued and (len(self._open), self._holders) <= (2, 1)

    def _start(self, name: str, attributes: dict[str, str]) -> None:
        parent_path, sibling_counts = self._open[-1]
        path, self._text_length = f"{parent_path}/{name}", 0
        self._holders += len(self._open) == 2
        if not self._began_earlier():
            sibling_counts[path] = sibling_counts.get(path, 0) + 1
        self._open.append((path, {}))
        for attribute, value in attributes.items():
            if attribute.partition(":")[0] != "xmlns":
                stats = self._tallies[f"{path}/@{attribute}"]
                stats.add_siblings(1)
                stats.add_value(len(value))

    def _text(self, text: str) -> None:
        self._text_length += len(text)

    def _end(self, name: str) -> None:
        path, child_counts = self._open.pop()
        parent_index = (
            {1: 0, 2: self._holders}.get(len(self._open)) if self._is_piece else None
        )
        for child_path, count in child_counts.items():
            if parent_index is None:
                self._tallies[child_path].add_siblings(count)
            else:
                self._counted.append(
                    {"path": child_path, "holder": parent_index, "nodes": count}
                )
        if not child_counts and not self._began_earlier():
            self._tallies[path].add_value(self._text_length)
