"""Jaccard similarity join on documents' word n-gram sets, using MinHash LSH banding.

Signatures only generate candidate pairs; each pair is verified on the full n-gram sets of both
texts. Words are split on ASCII whitespace with A-Z lowercased, and n-grams are stored as 64-bit
hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.llm import arrays, frames
from jewelcase.llm.buckets import ROUNDING, cluster_similar_rows, tables_for_recall
from jewelcase.operators.skew import broadcast_if_small, lookup

_SIGNATURE_SCHEMA = (
    "id bigint, row_hash bigint, content binary, weight bigint, buckets array<bigint>"
)
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``words``-gram sets have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, and more similar
    pairs are far less likely to be missed. A signature has up to ``max_hashes`` values; more hashes
    mean fewer false candidates.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 288
    seed: int = 0

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` with the most rows that meet ``recall`` within ``max_hashes``."""
        for rows in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows
            if (1 - collision_prob) ** (self.max_hashes // rows) <= 1 - self.recall:
                return tables_for_recall(collision_prob, self.recall), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )

    def links(self, texts: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        unique_indices, inverse = np.unique(
            np.concatenate([left, right]), return_inverse=True
        )
        ngram_sets = _build_ngram_sets(texts.take(unique_indices), self.words)
        return (
            _pairwise_jaccard([ngram_sets[i] for i in inverse], len(left))
            >= self.threshold
        )

    def is_central(self, texts: pa.Array, sample: np.ndarray) -> np.ndarray:
        """Flag texts close to the centroid, the set of n-grams found in most sampled texts."""
        ngram_sets = _build_ngram_sets(texts, self.words)
        ngrams, doc_freqs = np.unique(
            np.concatenate([ngram_sets[i] for i in sample]), return_counts=True
        )
        centroid = ngrams[2 * doc_freqs > len(sample)]
        return (
            _pairwise_jaccard([centroid, *ngram_sets], 1)[0]
            > (1 + self.threshold) / 2 + ROUNDING
        )

    def loners(self, candidates_df: DataFrame) -> DataFrame:
        """Return the texts that have too many unshared n-grams to match any other candidate."""
        ngrams_df = candidates_df.select(
            "node", F.col("payload").alias("text")
        ).mapInArrow(
            partial(_extract_ngrams, self.words), "node bigint, grams array<bigint>"
        )
        exploded_df = ngrams_df.selectExpr(
            "node", "size(grams) AS size", "explode(grams) AS gram"
        )
        doc_freqs_df = exploded_df.groupBy("gram").agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        unshared_counts_df = (
            doc_freqs_df.where("holders = 1").groupBy("node", "size").count()
        )
        return unshared_counts_df.where(
            1 - F.col("count") / F.col("size") < self.threshold - ROUNDING
        )


def join_similar(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Match similar ``doc_id, text`` rows and cluster them by connected component.

    Returns for every row ``doc_id``, the smallest id in its cluster as ``class_id``, its number of
    matches as ``n_links``, ``class_size``, ``kept`` (true only for the first row of each cluster)
    and ``row_hash``.

    A text shorter than one n-gram is treated as a single n-gram, so null, empty and blank texts are
    duplicates of each other. Repeated rows match like any other duplicates. Null ids sort last.
    Other columns are ignored; empty input returns an empty DataFrame.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        frames.row_hash("text"),
        frames.text_or_empty().alias("text"),
    )

    def attach_text(candidates_df: DataFrame) -> DataFrame:
        join_keys = ["id", "row_hash"]
        candidate_keys_df = broadcast_if_small(candidates_df.select(*join_keys, "node"))
        payloads_df = lookup(
            texts_df, candidate_keys_df, join_keys, match_nulls=True
        ).selectExpr("node", "text AS payload")
        return candidates_df.join(
            payloads_df.dropDuplicates(["node"]).hint("merge"), "node"
        )

    signatures_df = frames.map_texts(
        texts_df,
        partial(_compute_signatures, similarity, *similarity.banding()),
        _SIGNATURE_SCHEMA,
    )
    return cluster_similar_rows(signatures_df, attach_text, similarity).selectExpr(
        "id AS doc_id",
        "class_id",
        "n_links",
        "class_size",
        "is_first AS kept",
        "row_hash",
    )


def drop_similar(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the one row per cluster that :func:`join_similar` keeps, with all its columns."""
    decisions_df = join_similar(docs, similarity).withColumnRenamed("kept", "copies")
    return frames.replicate_docs(docs, frames.row_hash("text"), decisions_df)


def _build_ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text. Every set is non-empty."""
    words = arrays.split_words(texts)
    padding = np.maximum(size - words.per_text, 0)
    ends = arrays.lengths_to_offsets(words.per_text)[1:]
    word_hashes = np.insert(
        words.distinct_hashes()[words.codes], np.repeat(ends, padding), 0
    )
    ngrams = arrays.hash_windows(word_hashes, size)
    offsets = arrays.lengths_to_offsets(words.per_text + padding).tolist()
    sorted_ngrams = (
        np.sort(ngrams[start : end - size + 1])
        for start, end in zip(offsets, offsets[1:])
    )
    return [doc_ngrams[arrays.run_starts(doc_ngrams)] for doc_ngrams in sorted_ngrams]


def _extract_ngrams(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches):
        ngram_sets = _build_ngram_sets(chunk["text"], size)
        ngrams = arrays.list_array(
            np.concatenate(ngram_sets).view(np.int64), [*map(len, ngram_sets)]
        )
        yield pa.record_batch({"node": chunk["node"], "grams": ngrams})


def _compute_signatures(
    similarity: SimilarityConfig,
    bands: int,
    rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Multiplying by an odd number permutes the odd 32-bit integers.
    rng = np.random.default_rng(similarity.seed)
    multipliers = rng.integers(1 << 32, size=rows * bands, dtype=np.uint32) | np.uint32(
        1
    )
    for chunk in arrays.text_chunks(batches, 1 << 20):
        ngram_sets = _build_ngram_sets(chunk["text"], similarity.words)
        ngrams = np.concatenate(ngram_sets).astype(np.uint32) | np.uint32(1)
        starts = arrays.lengths_to_offsets([*map(len, ngram_sets)])[:-1]
        minhashes = np.array(
            [
                np.minimum.reduceat(ngrams * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        buckets = arrays.hash_rows(minhashes.reshape(rows, bands, -1)).view(np.int64)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "row_hash": chunk["row_hash"],
                "content": [
                    xxhash.xxh3_128_digest(doc_ngrams) for doc_ngrams in ngram_sets
                ],
                "weight": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "buckets": arrays.list_array(
                    buckets.T.ravel(), np.full(len(ngram_sets), bands)
                ),
            }
        )


def _pairwise_jaccard(sets: list[np.ndarray], num_left: int) -> np.ndarray:
    """Compute the Jaccard similarity of each of the first ``num_left`` sets with each of the rest.

    Intersection sizes are the product of two incidence matrices over the elements on both sides.
    """
    elements = np.concatenate(sets)
    sizes = np.array([*map(len, sets)])
    order = elements.argsort()
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    starts = arrays.run_starts(elements[order])
    run_lengths = np.diff(starts, append=len(elements))
    on_both_sides = (np.minimum.reduceat(set_ids, starts) < num_left) & (
        np.maximum.reduceat(set_ids, starts) >= num_left
    )
    set_ids = set_ids[np.repeat(on_both_sides, run_lengths)]
    run_lengths = run_lengths[on_both_sides]

    intersection_sizes = np.zeros((num_left, len(sets) - num_left))
    for offset in range(0, len(run_lengths), _COLUMN_BATCH_SIZE):
        batch_lengths = run_lengths[offset : offset + _COLUMN_BATCH_SIZE]
        columns = np.repeat(np.arange(len(batch_lengths)), batch_lengths)
        incidence = np.zeros((len(sets), len(batch_lengths)), np.float32)
        incidence[set_ids[: len(columns)], columns] = 1
        intersection_sizes += incidence[:num_left] @ incidence[num_left:].T
        set_ids = set_ids[len(columns) :]
    return intersection_sizes / (
        sizes[:num_left, None] + sizes[num_left:] - intersection_sizes
    )
