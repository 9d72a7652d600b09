"""Connected components of a graph with integer node ids, using per-partition graph contraction."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.llm.arrays import hash_rows
from jewelcase.operators.skew import lookup, max_group_rows
from jewelcase.scratch import materialize_as_table

_CANDIDATES_SCHEMA = "node bigint, component bigint, rank bigint"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a, b`` with a representative node as its ``component``.

    Self-loops are ignored. Each iteration splits the edges into partitions of bounded size and
    assigns the nodes new pseudo-random ranks. Every node merges into the minimum-rank node that it
    is connected to within any partition, and the edges are remapped to the merged nodes. Even a
    path graph converges in a logarithmic number of iterations, and the edges of a high-degree node
    are split across partitions like any others.
    """
    edges_per_partition = max_group_rows(edges_df.sparkSession)
    mappings = []
    for seed in count():
        canonical_edges_df = edges_df.where("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges_df = materialize_as_table(canonical_edges_df.distinct())
        if not (num_edges := edges_df.count()):
            break
        partitioned_df = edges_df.repartitionByRange(
            math.ceil(num_edges / edges_per_partition), "a", "b"
        )
        candidates_df = partitioned_df.mapInArrow(
            partial(_propose_components, seed), _CANDIDATES_SCHEMA
        )
        min_rank_component = F.min_by("component", "rank").alias("component")
        mappings.append(
            materialize_as_table(candidates_df.groupBy("node").agg(min_rank_component))
        )
        for endpoint in ("a", "b"):
            joined_df = lookup(
                edges_df, mappings[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges_df = joined_df.withColumn(endpoint, F.col("component")).drop(
                "component"
            )

    components_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        final_labels_df = components_df.selectExpr(
            "node AS component", "component AS final"
        )
        components_df = lookup(
            mapping_df, final_labels_df, ["component"], "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components_df


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given the edges ``src, dst``."""
    roots = np.arange(num_nodes, dtype=np.int32)
    while len(src):
        np.minimum.at(
            roots,
            np.maximum(src, dst),
            np.minimum(src, dst).astype(np.int32, copy=False),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _propose_components(
    seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum-rank node that it is connected to within this partition."""
    if not (partition := list(batches)):
        return
    endpoints = np.concatenate(
        [batch[endpoint].to_numpy() for endpoint in ("a", "b") for batch in partition]
    )
    # For a fixed seed the hash is a permutation, so ranks are unique.
    hashes = hash_rows([np.full(len(endpoints), seed), endpoints]).view(np.int64)
    ranks, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = find_component_roots(len(ranks), *inverse.reshape(2, -1))
    yield pa.record_batch(
        {"node": nodes, "component": nodes[roots], "rank": ranks[roots]}
    )
