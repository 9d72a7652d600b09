"""Score texts with an interpolated modified Kneser-Ney n-gram model.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
A token is either a word, split on ASCII whitespace with A-Z lowercased, or the end-of-text marker.
The model stores every n-gram of its training texts. Scoring memory-maps it and needs no shuffle.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.llm import arrays, frames
from jewelcase.llm.hash_arrays import HashTable, MemoryMappedTable
from jewelcase.llm.model_folder import ModelFolder
from jewelcase.llm.ngram_counts import (
    START_ID,
    CountStats,
    count_ngrams,
    count_words,
    encode,
)
from jewelcase.sources.folders import Folder

MANIFEST = "model.json"
UNIGRAM_SMOOTHING = 0.5
# Discounts for counts of 1, 2 and 3+, used when a tiny or synthetic corpus gives no valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A saved model: the vocabulary table, then one table per order, each with count statistics."""

    folder: ModelFolder
    tables: list[HashTable]
    tallies: list[CountStats]

    @property
    def train_tokens(self) -> int:
        return self.tallies[0].total


def train(
    docs: DataFrame, folder: str, order: int = 3, shard_entries: int = 1_000_000
) -> LanguageModel:
    """Train on every full ``text`` and save the model to a new folder accessible to all executors.

    ``shard_entries`` controls task and file sizes and does not affect the model. Null text is
    treated as empty and still has an end-of-text token. Duplicate rows are counted individually.
    Empty input produces a model with no known words.
    """
    spark = docs.sparkSession
    texts_df = docs.select(frames.text_or_empty().alias("text"))
    root = Folder(spark, folder)
    # Reserve the folder. The id prevents file name collisions with other models on an executor.
    root.create_text("model.id", model_id := uuid.uuid4().hex)
    model_folder = ModelFolder(root.uri)

    vocab_table, vocab_stats = count_words(
        texts_df, model_folder, model_id, shard_entries
    )
    model_folder.publish(spark, vocab_table)
    ngram_results = count_ngrams(
        texts_df,
        model_folder,
        model_id,
        vocab_table,
        vocab_stats.total,
        order,
        shard_entries,
    )
    manifest = [
        [asdict(table), asdict(stats)]
        for table, stats in [(vocab_table, vocab_stats), *ngram_results]
    ]
    root.create_text(MANIFEST, json.dumps(manifest))
    return load(spark, folder)


def load(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that :func:`train` saved in ``folder``."""
    root = Folder(spark, folder)
    manifest = json.loads(root.read_text(MANIFEST))
    return LanguageModel(
        ModelFolder(root.uri),
        [HashTable(**table) for table, _ in manifest],
        [CountStats(**stats) for _, stats in manifest],
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each ``doc_id, text`` row.

    Returns ``doc_id, n_tokens``, the number of tokens seen in training as ``n_known``, the model's
    log10 probability ``score`` and its ``perplexity``, and a baseline ``unigram_score`` with
    add-0.5 smoothing. All out-of-vocabulary words map to the same token.

    A null or blank text has only the end-of-text token. Null ids and duplicate rows are preserved.
    Other columns are ignored; empty input returns an empty DataFrame.
    """
    for table in model.tables:
        model.folder.publish(docs.sparkSession, table)
    texts_df = docs.select(
        F.col("doc_id").cast("long"), frames.text_or_empty().alias("text")
    )
    scored_df = frames.map_texts(texts_df, partial(_score, model), _SCORES_SCHEMA)
    return scored_df.withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    )


def discounts(stats: CountStats) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+, whose mass goes to the next lower order."""
    count_of_counts = (stats.n1, stats.n2, stats.n3, stats.n4)
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    scale = stats.n1 / (stats.n1 + 2 * stats.n2)
    estimates = tuple(
        n - (n + 1) * scale * count_of_counts[n] / count_of_counts[n - 1]
        for n in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _score(
    model: LanguageModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocab_table, *ngram_tables = map(model.folder.mapped, model.tables)
    vocab_size = model.tallies[0].distinct + 1
    for chunk in arrays.text_chunks(batches):
        token_ids, counts, lengths = encode(
            chunk["text"], vocab_table, len(ngram_tables)
        )
        unigram_probs = (counts + UNIGRAM_SMOOTHING) / (
            model.train_tokens + UNIGRAM_SMOOTHING * vocab_size
        )
        probs = _interpolate_probabilities(
            token_ids, ngram_tables, model.tallies[1:], 1 / vocab_size
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": lengths,
                "n_known": arrays.sum_runs(counts > 0, lengths),
                "unigram_score": arrays.sum_runs(np.log10(unigram_probs), lengths),
                "score": arrays.sum_runs(np.log10(probs), lengths),
            }
        )


def _interpolate_probabilities(
    token_ids: np.ndarray,
    tables: list[MemoryMappedTable],
    table_stats: list[CountStats],
    uniform_prob: float,
) -> np.ndarray:
    """Compute each token's probability, interpolating from uniform up to the highest order."""
    positions = np.flatnonzero(token_ids != START_ID)
    probs = np.full(len(positions), uniform_prob)
    unigram_stats = table_stats[0]
    context_counts = np.array(
        [
            [
                unigram_stats.total,
                unigram_stats.n1,
                unigram_stats.n2,
                unigram_stats.distinct - unigram_stats.n1 - unigram_stats.n2,
            ]
        ]
    )
    for order, (table, stats) in enumerate(zip(tables, table_stats), 1):
        # Row i is the n-gram starting at i. The one just before a token is its next-order context.
        entries = table.lookup(arrays.hash_windows(token_ids, order))
        counts = entries[positions - order + 1, 0]
        discount_by_count = np.array([0, *discounts(stats)])
        mass = (
            counts
            - discount_by_count[np.minimum(counts, 3)]
            + context_counts @ discount_by_count * probs
        )
        np.divide(mass, context_counts[:, 0], out=probs, where=context_counts[:, 0] > 0)
        context_counts = entries[positions - order, 1:]
    return probs
