"""Classify text as a label or a title to detect CDs that have the two fields swapped.

The model is naive Bayes over text features. Its weights are stored in a table, so the vocabulary
can be any size. They are integers, so identical texts get identical scores regardless of the order
in which Spark sums them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.functions.text import normalize_text
from jewelcase.operators import reconcile
from jewelcase.operators.skew import lookup
from jewelcase.scratch import materialize

PRIOR_SHARE_SWAPPED = 0.05
SMOOTHING = 0.5
STEPS_PER_LOG_UNIT = 1000


@dataclass(frozen=True)
class SwapModel:
    """A classifier whose ``trait, weight`` rows hold each feature's log-odds of label vs. title."""

    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> SwapModel:
        """Fit on deduplicated ``asin, label, title`` rows, which are assumed to be correct."""
        odds = f"(count_if(is_label) + {SMOOTHING}) / (count_if(NOT is_label) + {SMOOTHING})"
        weight = F.expr(f"bigint({STEPS_PER_LOG_UNIT} * ln({odds})) AS weight")
        return cls(_extract_features(examples.distinct()).groupBy("trait").agg(weight))

    def score(self, cd: DataFrame) -> DataFrame:
        """Return ``asin, swap_score``: the swap probability given only the label and title."""
        prior = math.log(PRIOR_SHARE_SWAPPED / (1 - PRIOR_SHARE_SWAPPED))
        scaled_log_odds = F.zeroifnull(F.expr("sum(if(is_label, -weight, weight))"))
        swap_prob = 1 / (1 + F.exp(-prior - scaled_log_odds / STEPS_PER_LOG_UNIT))
        weighted = lookup(_extract_features(cd), self.weights, ["trait"], "left")
        return weighted.groupBy("asin").agg(swap_prob.alias("swap_score"))


def flag_swapped(cd: DataFrame, items: DataFrame) -> DataFrame:
    """Score stored CDs with a model trained on the feed's other CDs, and join the feed's evidence.

    Items of stored CDs are held out of training, so ``evidence`` is a fair test of the model.
    """
    examples = materialize(items.select("asin", "label", "title").dropna().distinct())
    scores = SwapModel.fit(examples.join(cd, "asin", "left_anti")).score(cd)
    return scores.join(reconcile.swap_evidence(cd, examples), "asin").selectExpr(
        "asin", "swap_score", "swap_score > 0.5 AS flagged", "evidence"
    )


def _extract_features(df: DataFrame) -> DataFrame:
    """Return ``asin, is_label, trait`` for each hashed feature of each row's label and title."""
    texts = df.selectExpr(
        "asin", "stack(2, true, label, false, title) AS (is_label, text)"
    )
    features = r"""concat(
        array(
            xxhash64('text', text),
            xxhash64('shape', regexp_replace(text, r'[\p{L}\p{M}]+', 'a')),
            xxhash64('script', regexp_like(text, r'[^\p{IsLatin}\p{IsCommon}]'))),
        transform(array_distinct(split(text, ' ')), word -> xxhash64('word', word)))"""
    normalized = texts.withColumn("text", normalize_text("text"))
    return normalized.selectExpr("asin", "is_label", f"explode({features}) AS trait")
