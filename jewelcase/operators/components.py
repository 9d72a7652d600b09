"""Connected components by iterative graph contraction.

See Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.operators.skew import aggregate_by_struct, lookup
from jewelcase.scratch import materialize, materialize_as_table

_CANDIDATES_SCHEMA = "node string, rank bigint, component string"


def links_by_shared_key(members: DataFrame) -> DataFrame:
    """Build links ``a, b`` from ``node, key`` rows, connecting all nodes that share a key.

    Each node is linked only to its key's minimum node, so a key with n nodes yields n - 1 links.
    """
    members = materialize_as_table(members)
    min_max_exprs = F.min("node").alias("hub"), F.max("node").alias("last")
    shared_keys = (
        aggregate_by_struct(members, "key", *min_max_exprs)
        .where("hub <> last")
        .drop("last")
    )
    return (
        lookup(members, shared_keys, ["key"])
        .where("node <> hub")
        .selectExpr("node AS a", "hub AS b")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for links between string nodes ``a, b``.

    A component is identified by one of its nodes. Each iteration assigns new pseudo-random ranks,
    merges every node into the lowest-ranked node it can reach within one batch of links, and remaps
    the links to the merged nodes. The graph shrinks by a steady factor, so even a long chain takes
    a logarithmic number of iterations. No task holds more than one batch: a high-degree node is
    reduced by a partial aggregate, and is read through a join that Spark can split.
    """
    links = _deduplicate_links(links)
    mappings = []
    for seed in count():
        ranked = links.selectExpr(
            f"xxhash64({seed}, a)", "a", f"xxhash64({seed}, b)", "b"
        )
        candidates = ranked.mapInArrow(_propose_components, _CANDIDATES_SCHEMA)
        lowest_ranked = F.min(F.struct("rank", "component"))["component"]
        mappings.append(
            materialize(
                candidates.groupBy("node").agg(lowest_ranked.alias("component"))
            )
        )
        for endpoint in ("a", "b"):
            joined = lookup(
                links, mappings[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            links = joined.withColumn(endpoint, F.col("component")).drop("component")
        links = _deduplicate_links(links)
        if links.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = components.selectExpr("node AS component", "component AS final")
        components = lookup(mapping, resolved, ["component"], "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _deduplicate_links(links: DataFrame) -> DataFrame:
    normalized = links.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_as_table(normalized.distinct())


def _propose_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch to map every node to its minimum reachable ``(rank, node)``."""
    for batch in filter(len, batches):
        rank_a, a, rank_b, b = (column.to_pylist() for column in batch.columns)
        parents = {}
        for endpoints in zip(zip(rank_a, a), zip(rank_b, b)):
            min_root, max_root = sorted(
                _find_root(parents, endpoint) for endpoint in endpoints
            )
            parents[max_root] = min_root
        candidates = [
            (ranked_node[1], *_find_root(parents, ranked_node))
            for ranked_node in parents
        ]
        yield pa.record_batch(
            list(zip(*candidates)), names=["node", "rank", "component"]
        )


def _find_root(parents: dict[tuple, tuple], node: tuple) -> tuple:
    while (parent := parents.setdefault(node, node)) != node:
        parents[node] = parents[parent]
        node = parent
    return node
