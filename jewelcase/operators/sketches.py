"""Approximate statistics from bounded-size sketches, where exact ones would shuffle every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.functions.money import to_cents, to_price
from jewelcase.functions.text import clean_asin
from jewelcase.operators.skew import lookup
from jewelcase.operators.views import union_all

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Minimum support accepted by Spark's freqItems.
MIN_SKETCH_SHARE = 1e-4


def price_quantiles(cd_df: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Estimate new and used price quantiles per label and overall (where the label is null)."""
    probabilities = list(QUANTILES.values())
    accuracy = int(1 / relative_error)
    quantiles_df = cd_df.rollup("label").agg(
        F.count("*").alias("cd_count"),
        F.percentile_approx(to_cents("low_new_price"), probabilities, accuracy).alias(
            "new"
        ),
        F.percentile_approx(to_cents("low_used_price"), probabilities, accuracy).alias(
            "used"
        ),
    )
    unpivoted_df = quantiles_df.unpivot(
        ["label", "cd_count"], ["new", "used"], "price_kind", "cents"
    )
    price_cols = (
        to_price(F.col("cents")[index]).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return unpivoted_df.select("label", "price_kind", "cd_count", *price_cols)


def label_distinct_counts(catalog: Catalog, lg_config_k: int = 14) -> DataFrame:
    """Count CDs and tracks, and estimate distinct artists and track titles, per label and overall.

    The overall row merges the per-label HyperLogLog sketches, so the tracks are scanned only once.
    With ``lg_config_k=14`` the standard error is below 1%.
    """
    # Hash values first, both to avoid shuffling strings and because sketches ignore empty strings.
    title_hashes_df = catalog.track.selectExpr(
        "cd_asin AS asin", "xxhash64(title) AS title"
    )
    hashes_df = union_all(
        catalog.cd.selectExpr("label", "xxhash64(artist) AS artist"),
        lookup(title_hashes_df, catalog.cd.select("asin", "label"), ["asin"]).drop(
            "asin"
        ),
    )
    label_sketches_df = hashes_df.groupBy("label").agg(
        F.count("artist").alias("cd_count"),
        F.count("title").alias("track_count"),
        F.hll_sketch_agg("artist", lg_config_k).alias("artists"),
        F.hll_sketch_agg("title", lg_config_k).alias("track_titles"),
    )
    return label_sketches_df.rollup("label").agg(
        *(F.sum(name).alias(name) for name in ("cd_count", "track_count")),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("artists", "track_titles")
        ),
    )


def frequent_asins(log_df: DataFrame, min_support: float) -> DataFrame:
    """Return row counts for ASINs that make up at least ``min_support`` of a log's non-null ASINs.

    A Misra-Gries summary with 2 / ``min_support`` counters finds the candidates. A second scan
    counts only those, so the long tail of rare ASINs is never shuffled.
    """
    asins_df = log_df.select(clean_asin().alias("asin")).dropna()
    if min_support / 2 >= MIN_SKETCH_SHARE:
        freq_items_df = asins_df.freqItems(["asin"], min_support / 2)
        candidates_df = freq_items_df.select(
            F.explode("asin_freqItems").alias("candidate")
        )
        joined_df = asins_df.join(
            F.broadcast(candidates_df), F.expr("asin = candidate"), "left"
        )
        asins_df = joined_df.selectExpr("candidate AS asin")
    counts_df = asins_df.groupBy("asin").agg(F.count("*").alias("row_estimate"))
    total_rows = counts_df.select(F.sum("row_estimate")).scalar()
    return counts_df.where(
        F.isnotnull("asin") & (F.col("row_estimate") / total_rows >= min_support)
    )
