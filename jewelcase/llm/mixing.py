"""Mix sources to target weights using Pareto order sampling.

Each source's target is first filled with full copies of all its documents. The remainder is a
fixed-size sample, measured in words: documents are ranked by their random odds divided by their
inclusion odds and selected in that order.
See Rosén, "On sampling with probability proportional to size" (1997).
Only DataFrame functions are used, and no source is ever sorted in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jewelcase.llm import frames
from jewelcase.operators.ordered import number_rows
from jewelcase.operators.skew import broadcast_if_small, lookup
from jewelcase.scratch import materialize_as_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Finite substitute for the infinite log odds at probability 1; random log odds stay within +/-40.
CERTAIN_LOG_ODDS = 1000.0

Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name; the ``None`` key matches documents with a null source."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return assign_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_unnamed", F.isnull("source"))
        numbered = number_rows(flagged, ["is_unnamed", "source"], "source_no")
        index = ((F.col("source_no") - 1) % len(cycle)).cast("int")
        return numbered.select(
            *sources.columns, F.lit([*map(float, cycle)])[index].alias("weight")
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    A total of ``budget`` times the corpus word count is allocated to sources by ``weights``. Each
    document appears at most ``max_copies`` times, and any resulting shortfall is redistributed to
    the other sources. A document's inclusion probability scales with its size to the power
    ``size_exponent``: 0 gives uniform probabilities, and 1 makes them proportional to size.
    """

    weights: Weights
    budget: float = 1.0
    max_copies: int = 3
    size_exponent: float = 0.5
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each ``doc_id, text, source`` row the mix includes.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the
    selected word count ``taken``, and ``source, copies, inclusion, row_hash``. Each source deviates
    from its target by at most half a document. The result depends on the seed, but not on the
    input partitioning.

    Null or blank text has size 0 and appears only in full copies of its source. A null source is
    treated as a separate source, and null ids are valid. Duplicate rows are counted separately;
    they tie in rank, and the sample cutoff may fall between them. Other columns are ignored. Empty
    input produces empty output.
    """
    size = F.regexp_count(frames.text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize_as_table(
        docs.select("doc_id", _row_hash(), "source", size.alias("size"))
    )
    histogram = materialize_as_table(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("n_docs"))
    )
    sources = materialize_as_table(
        _with_scale(_compute_targets(histogram, config), histogram, config)
    )

    rows = _join_on_source(doc_sizes, sources).withColumn(
        "inclusion", F.least(F.col("scale") * _importance(config), F.lit(1.0))
    )
    ranked = _with_preceding_word_count(
        rows.withColumn("rank", _pareto_rank(config.seed))
    )
    is_within_cutoff = F.col("words_before") + F.col("size") / 2 <= F.col("rest")
    is_sampled = (F.col("inclusion") > 0) & is_within_cutoff
    return ranked.withColumn("copies", F.col("whole") + is_sampled.cast("long")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
        "inclusion",
        "row_hash",
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row, with all its columns, as many times as :func:`plan_mix` specifies."""
    return frames.replicate_docs(docs, _row_hash(), plan_mix(docs, config))


def _row_hash() -> Column:
    return frames.row_hash("text", "source")


def _importance(config: MixConfig) -> Column:
    return F.when(
        F.col("size") > 0, F.pow("size", F.lit(config.size_exponent))
    ).otherwise(0.0)


def _join_on_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    lookup_table = broadcast_if_small(sources, F.octet_length("source"))
    return lookup(rows, lookup_table, ["source"], match_nulls=True)


def _compute_targets(histogram: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` word count as ``whole`` copies plus a remainder ``rest``."""
    totals = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_docs")).alias("source_size"),
        F.sum("n_docs").alias("source_docs"),
    )
    sources = materialize_as_table(config.weights(totals))
    max_words = F.col("source_size") * float(config.max_copies)

    words_per_weight, n_exhausted = 0.0, None
    while True:
        is_exhausted = F.col("weight") * words_per_weight > max_words
        stats = sources.agg(
            F.count_if(is_exhausted).alias("exhausted"),
            F.sum("source_size").alias("words"),
            F.zeroifnull(F.sum(F.when(is_exhausted, max_words))).alias("supplied"),
            F.sum(F.when(~is_exhausted, F.col("weight"))).alias("open_weight"),
        ).first()
        if stats.exhausted == n_exhausted or not stats.open_weight:
            break
        n_exhausted = stats.exhausted
        rebalanced_rate = (
            config.budget * stats.words - stats.supplied
        ) / stats.open_weight
        words_per_weight = max(words_per_weight, rebalanced_rate)

    return (
        sources.withColumn(
            "target", F.least(F.col("weight") * words_per_weight, max_words)
        )
        .withColumn(
            "whole", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .withColumn("rest", F.expr("greatest(target - whole * source_size, 0)"))
    )


def _with_scale(
    targets: DataFrame, histogram: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the ``scale`` at which a source's expected sampled word count equals its ``rest``.

    Inclusion probabilities are ``min(1, scale * importance)``. Assuming probability 1 for all
    documents above a size threshold can only overestimate the expected word count, so the true
    scale is the maximum over all thresholds. Each window partition contains one source's distinct
    sizes, of which there are fewer than sqrt(2w) + 1 for w words.
    """
    n_words = F.col("size") * F.col("n_docs")
    cumulative_window = Window.partitionBy("source").orderBy("size")
    running_totals = histogram.select(
        "source",
        F.sum(n_words).over(cumulative_window).alias("open_words"),
        F.sum(n_words * _importance(config)).over(cumulative_window).alias("open_mass"),
    )
    candidate_scale = F.expr("try_divide(rest - (source_size - open_words), open_mass)")
    by_source = _join_on_source(running_totals, targets).groupBy(*targets.columns)
    return by_source.agg(F.zeroifnull(F.max(candidate_scale)).alias("scale"))


def _pareto_rank(seed: int) -> Column:
    """Return the log of the ratio of a document's random odds to its inclusion odds."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *frames.ROW_KEY), 12)
    uniform = (bits + 0.5) / float(1 << 52)
    prob = F.col("inclusion")
    log_odds = F.when(prob >= 1, CERTAIN_LOG_ODDS).when(prob <= 0, -CERTAIN_LOG_ODDS)
    return F.log(uniform / (1 - uniform)) - log_odds.otherwise(F.log(prob / (1 - prob)))


def _with_preceding_word_count(ranked: DataFrame) -> DataFrame:
    """Add the cumulative word count of the documents ranked before each one in its source.

    A source's n documents are bucketed by rank into roughly sqrt(n) bands of roughly sqrt(n)
    documents. Running totals are computed across bands and within each band.
    """
    banded = ranked.withColumn(
        "band", F.floor(F.col("rank") * F.sqrt("source_docs") / 8)
    )
    band_totals = banded.groupBy("source", "band").agg(F.sum("size").alias("words"))
    source_window = Window.partitionBy("source").orderBy("band")
    band_offsets = band_totals.select(
        "source",
        "band",
        (F.sum("words").over(source_window) - F.col("words")).alias("earlier"),
    )
    band_window = (
        Window.partitionBy("source", "band")
        .orderBy("rank", *frames.ROW_KEY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = banded.withColumn(
        "in_band", F.zeroifnull(F.sum("size").over(band_window))
    )
    joined = lookup(running_totals, band_offsets, ["source", "band"], match_nulls=True)
    return joined.withColumn("words_before", F.col("earlier") + F.col("in_band"))
