"""Score document quality from text and site-level priors, using hierarchical empirical Bayes.

Classifier scores for all documents are aggregated by host and by path within a host. Each host's
rate of high-quality documents is shrunk toward the corpus rate, and each path's toward its host's.
The prior strength at each level is estimated from the variance between sites. The path's posterior
rate then replaces the classifier's base rate as the document's prior.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jewelcase.llm import arrays, frames
from jewelcase.llm.text_classifier import CHUNK_BYTES, Classifier
from jewelcase.operators.skew import broadcast_if_small, lookup
from jewelcase.scratch import materialize_as_table

# Minimum and maximum weight of the parent's rate, as a pseudo-count of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)
_CLASSIFIED_SCHEMA = (
    "doc_id bigint, row_hash bigint, host bigint, path bigint, log_odds double"
)


@dataclass(frozen=True)
class Sites:
    """Columns or expressions for a document's host and its path within that host."""

    host: Column | str
    path: Column | str

    @staticmethod
    def from_url(url: Column | str) -> "Sites":
        """Extract the host (minus ``www.``) and first directory. Both are null for invalid URLs."""
        host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
        return Sites(
            F.regexp_replace(F.lower(host), r"^www\.", ""),
            F.regexp_extract(path, "^/([^/]*)/", 1),
        )

    def row_hash(self) -> Column:
        return frames.row_hash("text", self.host, self.path)


def score_quality(
    docs: DataFrame, classifier: Classifier, sites: Sites, threshold: float = 0.5
) -> DataFrame:
    """Compute the posterior probability that each ``doc_id, text`` row is high quality.

    Returns ``doc_id, score``, ``kept`` (``score >= threshold``), the classifier's raw
    ``text_score``, the posterior ``host_rate`` and ``path_rate``, and ``row_hash``. The rates are
    leave-one-out estimates, so a document's own evidence is not counted twice.

    Null or blank texts score 0, are not kept and are excluded from site statistics. A null host or
    path forms its own group. Null ids are passed through. Duplicate rows are each counted and get
    the same result. Other columns are ignored; empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        sites.row_hash(),
        F.xxhash64(sites.host).alias("host"),
        F.xxhash64(sites.path).alias("path"),
        frames.text_or_empty().alias("text"),
    )
    classified = materialize_as_table(
        frames.map_texts(texts, partial(_classify, classifier), _CLASSIFIED_SCHEMA)
    )
    classified = classified.withColumn("text_score", _sigmoid(F.col("log_odds")))
    site_stats = materialize_as_table(_aggregate_by_site(classified))
    corpus_rate, host_strength, path_strength = _estimate_priors(site_stats)

    def posterior_rate(
        level: str, parent_rate: Column | float, strength: float
    ) -> Column:
        other_scores_sum = F.col(f"{level}_good") - F.col("text_score")
        return (other_scores_sum + strength * parent_rate) / (
            F.col(f"{level}_docs") - 1 + strength
        )

    with_rates = (
        lookup(classified, broadcast_if_small(site_stats), ["host", "path"], "left")
        .withColumn("host_rate", posterior_rate("host", corpus_rate, host_strength))
        .withColumn(
            "path_rate", posterior_rate("path", F.col("host_rate"), path_strength)
        )
    )
    log_likelihood_ratio = F.col("log_odds") - math.log(
        classifier.base_rate / (1 - classifier.base_rate)
    )
    prior = F.least(F.greatest("path_rate", F.lit(1e-12)), F.lit(1 - 1e-12))
    score = _sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior)))
    return with_rates.select(
        "doc_id",
        F.zeroifnull(score).alias("score"),
        F.coalesce(score >= threshold, F.lit(False)).alias("kept"),
        "text_score",
        "host_rate",
        "path_rate",
        "row_hash",
    )


def drop_low_quality(
    docs: DataFrame, classifier: Classifier, sites: Sites, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, with all their columns."""
    decisions = score_quality(docs, classifier, sites, threshold).withColumnRenamed(
        "kept", "copies"
    )
    return frames.replicate_docs(docs, sites.row_hash(), decisions)


def _classify(
    classifier: Classifier, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches, CHUNK_BYTES):
        log_odds = classifier.log_odds(chunk["text"])
        yield chunk.drop_columns("text").append_column("log_odds", log_odds)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _aggregate_by_site(classified: DataFrame) -> DataFrame:
    """Count documents and sum their text scores per path and per host."""
    by_path = classified.dropna(subset="text_score").groupBy("host", "path")
    path_stats = by_path.agg(
        F.count("*").alias("path_docs"),
        F.sum("text_score").alias("path_good"),
        F.sum(F.col("text_score") ** 2).alias("squares"),
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_docs").alias("host_docs"), F.sum("path_good").alias("host_good")
    )
    return lookup(path_stats, host_stats, ["host"])


def _estimate_priors(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus rate and the host and path prior strengths, as pseudo-counts."""
    totals = site_stats.selectExpr(
        "sum(path_docs) AS docs",
        "sum(path_good) AS good",
        "sum(squares) AS squares",
        "count(*) AS paths",
        "count(DISTINCT host) AS hosts",
        "sum(path_good * path_good / path_docs) AS path_fit",
        "sum(path_good * host_good / host_docs) AS host_fit",
        "sum(path_docs * double(host_docs)) / sum(path_docs) AS host_lumps",
        "sum(path_docs / host_docs * path_docs) AS path_lumps",
    ).first()
    if not totals.docs:
        return 0.5, PRIOR_STRENGTH_BOUNDS[1], PRIOR_STRENGTH_BOUNDS[1]

    def estimate_strength(
        n_groups: int,
        group_ss: float,
        n_parents: int,
        parent_ss: float,
        size_correction: float,
    ) -> float:
        """Estimate the ratio of within-group to between-group variance by the method of moments."""
        if not n_parents < n_groups < totals.docs:
            return PRIOR_STRENGTH_BOUNDS[1]
        within_var = (totals.squares - group_ss) / (totals.docs - n_groups)
        between_var = (group_ss - parent_ss - (n_groups - n_parents) * within_var) / (
            totals.docs - size_correction
        )
        ratio = within_var / between_var if between_var > 1e-12 else math.inf
        return min(max(ratio, PRIOR_STRENGTH_BOUNDS[0]), PRIOR_STRENGTH_BOUNDS[1])

    return (
        (totals.good + 1) / (totals.docs + 2),
        estimate_strength(
            totals.hosts,
            totals.host_fit,
            1,
            totals.good**2 / totals.docs,
            totals.host_lumps,
        ),
        estimate_strength(
            totals.paths,
            totals.path_fit,
            totals.hosts,
            totals.host_fit,
            totals.path_lumps,
        ),
    )
