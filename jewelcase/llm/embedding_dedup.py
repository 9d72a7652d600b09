"""Find near-duplicate embeddings with random-hyperplane locality-sensitive hashing (LSH).

A random hyperplane separates two vectors with probability equal to their angle divided by pi. Each
hash table buckets a vector by the signs of its projections. Vectors that share a bucket are
verified by their exact cosine similarity. See Charikar, "Similarity estimation techniques from
rounding algorithms" (2002).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.llm import arrays
from jewelcase.llm.buckets import ROUNDING, cluster_similar_rows, tables_for_recall

# Extra sign bits per table, beyond those needed to give every vector its own bucket.
SPARE_BITS = 6
# Maximum sign bits per bucket id. The higher bits store the vector's dimension.
MAX_BITS = 44
_SIGNATURE_SCHEMA = "content binary, weight bigint, buckets array<bigint>"
_VECTOR_BATCH_SIZE = 1024


def find_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.95, recall: float = 0.999, seed: int = 0
) -> DataFrame:
    """Cluster ``vec_id, embedding`` rows whose cosine similarity is at least ``threshold``.

    Returns for every row ``vec_id``, its number of matches as ``n_links``, the smallest id in its
    connected component as ``component_id``, ``kept`` if that is its own id, and ``component_size``.
    Similarity is computed in double precision. A pair exactly at the threshold is found with
    probability ``recall`` at any input size: larger inputs use more sign bits to limit false
    candidates, and more tables to compensate.

    Vectors that are null, empty, zero or contain a null or non-finite value never match, nor do
    vectors of different dimensions. Repeated rows match like any other duplicates and get the same
    result. Null ids sort last. Other columns are ignored; empty input returns an empty DataFrame.
    """
    bits = min(embeddings.count().bit_length() + SPARE_BITS, MAX_BITS)
    tables = tables_for_recall((1 - math.acos(threshold) / math.pi) ** bits, recall)

    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.xxhash64(vector).alias("row_hash"),
        F.when(is_valid, vector).otherwise(F.array()).alias("payload"),
    )
    schema = f"{vectors_df.schema.toNullable().toDDL()}, {_SIGNATURE_SCHEMA}"
    signatures_df = vectors_df.mapInArrow(
        partial(_compute_signatures, tables, bits, seed), schema
    )
    return cluster_similar_rows(
        signatures_df, lambda df: df, _AngularDistance(threshold)
    ).selectExpr(
        "id AS vec_id",
        "n_links",
        "class_id AS component_id",
        "id <=> class_id AS kept",
        "class_size AS component_size",
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _compute_signatures(
    tables: int, bits: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["payload"].value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (dim, tables * bits)
            )
            same_dim_batch = batch.filter(dims == dim)
            for start in range(0, len(same_dim_batch), _VECTOR_BATCH_SIZE):
                yield _append_signature_columns(
                    same_dim_batch.slice(start, _VECTOR_BATCH_SIZE), hyperplanes, tables
                )


def _append_signature_columns(
    batch: pa.RecordBatch, hyperplanes: np.ndarray, tables: int
) -> pa.RecordBatch:
    matrix = _to_scaled_matrix(batch["payload"])
    dim = len(hyperplanes)
    signs = (matrix @ hyperplanes > 0).reshape(len(batch) * tables, -1)
    buckets = signs @ (1 << np.arange(signs.shape[1])) | np.int64(dim) << MAX_BITS
    digests = [xxhash.xxh3_128_digest(vector) if dim else None for vector in matrix]
    return (
        batch.append_column("content", pa.array(digests, pa.binary()))
        .append_column("weight", pa.array(np.full(len(batch), 8 * dim)))
        .append_column(
            "buckets", arrays.list_array(buckets, np.full(len(batch), tables))
        )
    )


@dataclass(frozen=True)
class _AngularDistance:
    """Angular distance metric. Vectors match at a cosine similarity of ``threshold`` or more."""

    threshold: float

    def links(
        self, vectors: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        matrix = _to_scaled_matrix(vectors)
        squared_norms = np.einsum("ij,ij->i", matrix, matrix)
        norm_products = np.sqrt(squared_norms[left, None] * squared_norms[right])
        return matrix[left] @ matrix[right].T / norm_products >= self.threshold

    def is_central(self, vectors: pa.Array, sample: np.ndarray) -> np.ndarray:
        matrix = _to_scaled_matrix(vectors)
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        centroid = unit_vectors[sample].sum(axis=0)
        min_cosine = math.cos(math.acos(self.threshold) / 2) + ROUNDING
        return unit_vectors @ centroid > min_cosine * np.linalg.norm(centroid)

    def loners(self, candidates_df: DataFrame) -> DataFrame:
        """Return no rows, as a vector cannot be pruned without comparing it to the others."""
        return candidates_df.limit(0)
