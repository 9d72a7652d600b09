"""Cluster similar rows from locality-sensitive hashing (LSH) buckets without materializing pairs.

1. Rows with identical content are deduplicated into one *node*, so copies add no comparisons.
2. Nodes are shuffled by bucket once. A bucket's minimum node id is its *hub*, and buckets with the
   same hub form a *cell*. Near-duplicates share most buckets, so they are replicated to a few cells
   instead of every bucket. A hash table and hub identify a bucket, so signatures can be dropped.
3. A cell too large for one task is split into slices, and each pair of slices forms a *tile*.
4. In a cell with many slices, the nodes within half the distance threshold of its centre form a
   *core*. By the triangle inequality they are all linked, so tiles skip comparisons within a core.
   A large group of near-duplicates therefore takes linear time. So does a large group that only
   shares a template, if the metric can prove that its nodes have no links within the group.
5. Each tile verifies its candidate pairs exactly. A pair is assigned to the first hash table where
   it collides, so it is counted once. A tile emits only a count and one spanning link per node.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jewelcase.llm.arrays import hash_rows, run_starts
from jewelcase.llm.components import connected_components, find_component_roots
from jewelcase.operators.skew import (
    broadcast_if_small,
    lookup,
    max_group_rows,
    repartition_for_fanout,
)
from jewelcase.operators.views import union_all
from jewelcase.scratch import materialize_as_table

# A Spark window can buffer about this many rows per group without allocating a second sorter.
HOT_BUCKET_NODES = 4000
HOT_BUCKET_DRAWS = 20
SMALL_SLICE_NODES = 100
SMALL_SLICES = 12
SLICE_NODES = 1500
SLICE_BYTES = 4 << 20
CROWDED_SLICES = 3
CENTRE_NODES = 15
NO_CORE = -1
# Nodes within this tolerance of a core's boundary are excluded from it and compared pairwise.
ROUNDING = 1e-9
# Put the bucket hash first, because it resolves nearly every sort comparison.
_BUCKET = ["bucket", "table"]
_TILE = ["hub", "low", "high"]


class DistanceMetric(Protocol):
    """A distance metric that links payloads within a threshold of each other."""

    def links(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the linked pairs between the ``left`` and ``right`` indices."""

    def is_central(self, payloads: pa.Array, sample: np.ndarray) -> np.ndarray:
        """Return a mask of the payloads within half the threshold of the sample's centre."""

    def loners(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes guaranteed to have no links among the given ``node, payload`` rows."""


def tables_for_recall(collision_prob: float, recall: float) -> int:
    """Return the hash table count needed for ``recall`` at a per-table collision probability."""
    if not (0 < recall < 1 and 0 < collision_prob <= 1):
        raise ValueError("The recall and the threshold must lie between 0 and 1.")
    return (
        math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def cluster_similar_rows(
    rows: DataFrame,
    with_payload: Callable[[DataFrame], DataFrame],
    metric: DistanceMetric,
) -> DataFrame:
    """Link ``rows`` that share a bucket and are within the ``metric`` threshold, and cluster them.

    Each row has an ``id``, a ``row_hash`` tiebreaker, a ``content`` key, its ``buckets`` (one per
    hash table) and a ``weight`` (payload size in bytes). Rows with identical content are linked;
    rows with null content are never linked. ``with_payload`` adds the ``payload`` column to the
    deduplicated rows that have candidate matches.

    Returns each row's ``id, row_hash``, its ``n_links`` to other rows, its cluster's minimum id as
    ``class_id``, the ``class_size``, and ``is_first``, true for exactly one row per cluster.
    """
    rows = materialize_as_table(
        rows.withColumn("row_no", F.monotonically_increasing_id())
    )
    nodes = materialize_as_table(_build_nodes(rows))
    candidates = materialize_as_table(
        nodes.drop("content", "buckets").join(_find_bucket_hubs(nodes), "node")
    )
    cell_members = materialize_as_table(_assign_cells(candidates))

    def load_payloads(members: DataFrame) -> DataFrame:
        selected = materialize_as_table(
            candidates.join(members.select("node").distinct(), "node")
        )
        return (
            with_payload(selected)
            .select("node", "copies", "hubs", "payload")
            .hint("merge")
        )

    links = _find_links(cell_members, load_payloads, metric)
    row_keys = rows.select("id", "row_hash", "row_no", "content")
    return lookup(row_keys, _build_clusters(nodes, links), ["content"], "left").select(
        "id",
        "row_hash",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("first.id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.coalesce("first.node", "row_no") == F.col("row_no")).alias("is_first"),
    )


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Deduplicate by content and count ``copies``. The first row's number is the ``node`` id."""
    sort_key = F.struct(F.isnull("id"), "id", "row_hash", "row_no")
    groups = rows.dropna(subset="content").groupBy("content")
    deduplicated = groups.agg(
        F.min_by(F.struct(*rows.columns), sort_key).alias("first"),
        F.count("*").alias("copies"),
    )
    return deduplicated.select("first.*", "copies").withColumnRenamed("row_no", "node")


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", F.posexplode("buckets").alias("table", "bucket"))


def _find_bucket_hubs(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with shared buckets, listing their ``table`` and ``hub`` in ``hubs``.

    Regular buckets get their hub from a single window. A hot bucket would overload one task, so
    its hub is aggregated and joined back instead.
    """
    members = _explode_buckets(nodes)
    hot_buckets = _find_hot_buckets(nodes)
    regular, hot = (
        lookup(members, hot_buckets, _BUCKET, how) for how in ("anti", "semi")
    )
    bucket_window = Window.partitionBy(*_BUCKET)
    with_hubs = regular.withColumns(
        {
            "hub": F.min("node").over(bucket_window),
            "size": F.count("*").over(bucket_window),
        }
    )
    hot_hubs = hot.groupBy(*_BUCKET).agg(F.min("node").alias("hub"))
    collisions = union_all(with_hubs.where("size > 1"), lookup(hot, hot_hubs, _BUCKET))
    return collisions.groupBy("node").agg(
        F.collect_list(F.struct("table", "hub")).alias("hubs")
    )


def _find_hot_buckets(nodes: DataFrame) -> DataFrame:
    """Estimate which buckets are too large for a window. Affects the plan, never the result.

    Exact counts would shuffle all members a second time. Instead, nodes are sampled so a bucket at
    the size limit yields ``HOT_BUCKET_DRAWS`` samples on average; half that many marks it as hot.
    """
    limit = min(HOT_BUCKET_NODES, max_group_rows(nodes.sparkSession))
    sampled = _explode_buckets(nodes.sample(min(HOT_BUCKET_DRAWS / limit, 1.0), seed=0))
    hot = (
        sampled.groupBy(*_BUCKET).count().where(F.col("count") >= HOT_BUCKET_DRAWS // 2)
    )
    return broadcast_if_small(materialize_as_table(hot.select(*_BUCKET)))


def _assign_cells(candidates: DataFrame) -> DataFrame:
    """Assign nodes to cells, returning one row per distinct ``node`` and ``hub``."""
    return candidates.select(
        "node", "weight", F.explode(F.array_distinct("hubs.hub")).alias("hub")
    )


def _find_links(
    cell_members: DataFrame,
    load_payloads: Callable[[DataFrame], DataFrame],
    metric: DistanceMetric,
) -> DataFrame:
    """Return rows of a ``node``, a partial ``links`` count and a ``root`` it is connected to."""
    sliced = _assign_slices(cell_members.withColumn("core", F.lit(NO_CORE)))
    core_links = []
    large_cells = materialize_as_table(sliced.where(F.col("slices") >= CROWDED_SLICES))
    if not large_cells.isEmpty():
        payloads = materialize_as_table(load_payloads(large_cells))
        cores = materialize_as_table(
            _find_cores(large_cells, payloads.hint("merge"), metric)
        )
        core_links.append(_count_core_links(cores))
        isolated = large_cells.join(metric.loners(payloads), "node", "left_semi")
        cell_members = materialize_as_table(
            cell_members.join(isolated, ["hub", "node"], "left_anti")
        )
        sliced = _assign_slices(
            cell_members.join(cores.drop("copies"), "node", "left").fillna(
                NO_CORE, ["core"]
            )
        )

    tiles = _tiles(sliced, load_payloads(cell_members))
    verified = _map_groups(
        tiles, _TILE, partial(_verify_tile, metric), ["node", "root", "links"]
    )
    return union_all(materialize_as_table(verified), *core_links)


def _assign_slices(cell_members: DataFrame) -> DataFrame:
    """Hash each cell member to a slice (``own``). A core spans ``slices`` slices from ``first``.

    Slices start small to spread a large cell across many tasks. After ``SMALL_SLICES`` they grow
    to the size limit instead, because each additional slice replicates every payload again.
    """
    max_slice_nodes = min(SLICE_NODES, max_group_rows(cell_members.sparkSession))
    effective_bytes = F.greatest(F.col("weight"), F.lit(SLICE_BYTES // max_slice_nodes))
    min_slices = F.least(F.ceil(F.count("*") / SMALL_SLICE_NODES), F.lit(SMALL_SLICES))
    n_slices = F.greatest(F.ceil(F.sum(effective_bytes) / SLICE_BYTES), min_slices)
    groups = cell_members.groupBy("hub", "core").agg(n_slices.alias("slices"))
    cell_window = Window.partitionBy("hub")
    groups = groups.withColumns(
        {
            "first": F.sum("slices").over(cell_window.orderBy("core"))
            - F.col("slices"),
            "cell_slices": F.sum("slices").over(cell_window),
        }
    )
    slice_id = F.col("first") + F.pmod(F.xxhash64("node"), "slices")
    return lookup(cell_members, groups, ["hub", "core"]).withColumn("own", slice_id)


def _find_cores(
    large_cells: DataFrame, payloads: DataFrame, metric: DistanceMetric
) -> DataFrame:
    """Return ``node, copies, core``, assigning each central node to the core of its largest cell.

    A cell's sample is replicated to all of its slices, so they all compute the same centre.
    """
    ranked = large_cells.withColumn(
        "lot",
        F.row_number().over(Window.partitionBy("hub").orderBy(F.xxhash64("node"))),
    )
    sample = ranked.where(F.col("lot") <= CENTRE_NODES).withColumns(
        {
            "own": F.explode(F.sequence(F.lit(0), F.col("slices") - 1)),
            "is_sample": F.lit(True),
        }
    )
    rows = union_all(large_cells, sample).select(
        "hub", "own", "node", "slices", "is_sample"
    )
    columns = ["node", "copies", "slices", "hub"]

    def select_central_nodes(batch: pa.RecordBatch) -> np.ndarray:
        sample_indices = np.flatnonzero(batch["is_sample"].is_valid())
        is_central = metric.is_central(batch["payload"], sample_indices)
        return np.array([batch[name].to_numpy() for name in columns])[:, is_central]

    with_payloads = rows.join(payloads.drop("hubs"), "node")
    by_node = _map_groups(
        with_payloads, ["hub", "own"], select_central_nodes, columns
    ).groupBy("node", "copies")
    return by_node.agg(F.max(F.struct("slices", "hub"))["hub"].alias("core"))


def _count_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return lookup(cores, totals, ["core"]).selectExpr(
        "node", "root", "rows - copies AS links"
    )


def _tiles(sliced: DataFrame, payloads: DataFrame) -> DataFrame:
    """Replicate each member and its payload once per slice in its cell, skipping its own core."""
    members = sliced.withColumn("skipped", F.expr(f"if(core = {NO_CORE}, 0, slices)"))
    paired = members.where("cell_slices > skipped").join(payloads, "node")
    paired = paired.withColumn(
        "other", F.expr("explode(sequence(0, cell_slices - skipped - 1))")
    )
    other_slice = F.expr("if(other < first, other, other + skipped)")
    tile_keys = F.least("own", other_slice).alias("low"), F.greatest(
        "own", other_slice
    ).alias("high")
    return paired.select("hub", *tile_keys, "own", "node", "copies", "hubs", "payload")


def _build_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and the cluster's ``first`` row and size for each linked ``content``."""
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.selectExpr("root AS a", "node AS b"))
    joined = nodes.join(degrees, "node", "left").join(components, "node", "left")
    linked = materialize_as_table(
        joined.select(
            "content",
            "copies",
            F.struct(F.isnull("id").alias("is_null"), "id", "row_hash", "node").alias(
                "own"
            ),
            F.coalesce("component", "node").alias("component"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        ).where("n_links > 0")
    )
    clusters = linked.groupBy("component").agg(
        F.min("own").alias("first"), F.sum("copies").alias("class_size")
    )
    clustered = lookup(linked, clusters, ["component"])
    return clustered.select("content", "n_links", "first", "class_size")


def _map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.RecordBatch], np.ndarray],
    output_cols: list[str],
) -> DataFrame:
    """Apply ``function`` to each group, sorted by node, to produce integer ``output_cols``.

    Most groups are tiny, so they share regular Arrow batches instead of using one batch per group.
    """

    def split_by_group(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_hashes = hash_rows(batch[key].to_numpy() for key in keys)
            starts = run_starts(key_hashes)
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield key_hashes[start], batch.slice(start, end - start)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = (
            [chunk for _, chunk in chunks]
            for _, chunks in groupby(split_by_group(batches), itemgetter(0))
        )
        for results in batched(
            (function(pa.concat_batches(group)) for group in groups), 200
        ):
            yield pa.record_batch(list(np.hstack(results)), names=output_cols)

    sorted_rows = repartition_for_fanout(rows, *keys).sortWithinPartitions(
        *keys, "node"
    )
    return sorted_rows.mapInArrow(
        process_partition, ", ".join(f"{column} bigint" for column in output_cols)
    )


def _verify_tile(metric: DistanceMetric, tile: pa.RecordBatch) -> np.ndarray:
    """Return each linked node in a tile, its component's minimum node id and its link count."""
    left, right, is_candidate = _candidates(tile)
    if not len(left):
        return np.empty((3, 0), np.int64)
    src, dst = (is_candidate & metric.links(tile["payload"], left, right)).nonzero()
    src, dst = left[src], right[dst]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    roots = find_component_roots(len(tile), src, dst)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return np.array([nodes, min_nodes[roots], degrees.astype(np.int64)])[:, degrees > 0]


def _candidates(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the tile's two slices and a mask of the pairs it must verify."""
    slice_ids, low, high = (tile[name].to_numpy() for name in ("own", "low", "high"))
    left, right = (
        np.flatnonzero(slice_ids == side).astype(np.int32) for side in (low, high)
    )
    hubs = _build_hub_matrix(tile["hubs"])
    is_tile_hub = hubs == tile["hub"].to_numpy()[:, None]

    is_candidate = np.empty((len(left), len(right)), bool)
    for start in range(0, len(left), 64):
        block = left[start : start + 64, None]
        collides = hubs[block] == hubs[right]
        first_table = collides.argmax(axis=2)
        is_candidate[start : start + 64] = (
            (first_table > 0) | collides[:, :, 0]
        ) & is_tile_hub[block, first_table]
    if low[0] == high[0]:
        is_candidate &= left[:, None] < right
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    return left[row_mask], right[col_mask], is_candidate[row_mask][:, col_mask]


def _build_hub_matrix(hub_lists: pa.ListArray) -> np.ndarray:
    """Build a node-by-table hub matrix. Unshared buckets get a per-node negative sentinel."""
    tables, hubs = (
        hub_lists.flatten().field(name).to_numpy() for name in ("table", "hub")
    )
    matrix = np.repeat(
        -1 - np.arange(len(hub_lists))[:, None], tables.max() + 1, axis=1
    )
    matrix[hub_lists.value_parent_indices().to_numpy(), tables] = hubs
    return matrix
