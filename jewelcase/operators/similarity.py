"""Match each CD to one with a similar set of track titles, without an all-pairs comparison.

1. Match CDs with identical title sets, then deduplicate to one representative per set.
2. Apply prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008): two similar sets must share
   one of their rarest titles, and that title's rank bounds their sizes. This has no false negatives
   and keeps common titles such as "Intro" or "Track 1" from generating candidates.
3. Compare each CD with a few candidates per prefix title, stopping once it has a match. This
   resolves all rare titles, as well as large clusters of near-duplicates.
4. Split the remaining buckets with MinHash LSH, so candidates must also agree on a band. Band width
   and count grow with the number of unmatched CDs to keep buckets small. A pair at the threshold is
   missed with probability ``MISS_RATE``. Each bucket's candidates are compared in batches (waves)
   of increasing size until none remain.

All reported similarities are exact.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.functions.fingerprints import (
    member_hashes,
    minhash_signature,
    set_fingerprint,
)
from jewelcase.functions.text import lower_and_trim
from jewelcase.operators.ordered import with_window_measures, row_number
from jewelcase.operators.skew import aggregate_by_struct, lookup
from jewelcase.operators.views import union_all
from jewelcase.scratch import materialize, materialize_as_table

MISS_RATE = 0.001
FIRST_WAVE = 16
WAVE_GROWTH = 4
# Floating-point tolerance, so that pairs exactly at the threshold are not filtered out.
SLACK = 1e-6


def find_similar_releases(track: DataFrame, threshold: float) -> DataFrame:
    """Return ``asin, partner_asin, similarity`` for CDs with a match at Jaccard >= ``threshold``.

    Title comparison ignores case and surrounding spaces.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    title_hashes = materialize(
        track.select(
            F.col("cd_asin").alias("asin"), *member_hashes(lower_and_trim("title"))
        ).distinct()
    )
    fingerprints = title_hashes.groupBy("asin").agg(set_fingerprint().alias("content"))
    asin_bounds = F.min("asin").alias("first"), F.max("asin").alias("last")
    content_groups = aggregate_by_struct(fingerprints, "content", *asin_bounds)
    with_bounds = materialize(lookup(fingerprints, content_groups, ["content"]))
    matches = [
        with_bounds.where("first <> last").selectExpr(
            "asin",
            "if(asin = first, last, first) AS partner_asin",
            "1.0D AS similarity",
        )
    ]
    if threshold == 1:
        return matches[0]

    representatives = with_bounds.where("asin = first").selectExpr(
        "asin", "content.size", "first = last alone"
    )
    tokens = lookup(
        title_hashes.selectExpr("asin", "high AS token"), representatives, ["asin"]
    )
    shared = materialize(_filter_shared_tokens(tokens))
    prefix_index = materialize_as_table(
        _assign_waves(_build_prefix_index(shared, threshold))
    )

    def match_wave(probes: DataFrame, index: DataFrame, wave: int) -> DataFrame:
        pairs = _candidates(probes, index.where(F.col("wave") == wave))
        best_matches = _best_partners(pairs, shared, threshold)
        matches.append(
            materialize_as_table(
                best_matches.join(probes.select("asin").distinct(), "asin")
            )
        )
        return lookup(probes, matches[-1].select("asin"), ["asin"], "left_anti")

    unmatched = match_wave(prefix_index.where("alone"), prefix_index, 0)
    band_params = materialize_as_table(
        _choose_band_params(unmatched, prefix_index.where("wave > 0"), threshold)
    )
    if max_width := band_params.agg(F.max("width")).first()[0]:
        matched = matches[-1].selectExpr("asin", "true AS settled")
        large_buckets = lookup(
            lookup(prefix_index, band_params, ["bucket"]), matched, ["asin"], "left"
        )
        lsh_index = materialize_as_table(
            _assign_waves(_split_buckets_by_band(large_buckets, tokens, max_width))
        )
        probes = lsh_index.where("alone AND settled IS NULL")
        for (wave,) in sorted(lsh_index.select("wave").distinct().collect()):
            probes = match_wave(probes, lsh_index, wave)
    return union_all(*matches)


def _filter_shared_tokens(tokens: DataFrame) -> DataFrame:
    """Keep titles that occur in multiple distinct sets, since only these contribute to overlap."""
    token_rarity = tokens.groupBy("token").agg((-F.count("*")).alias("rarity"))
    return lookup(tokens, token_rarity.where("rarity < -1"), ["token"])


def _build_prefix_index(shared: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest titles (``bucket``), with the ``max_size`` a match may have."""
    # If this is the rarest title that two sets share, they share at most ``max_overlap`` titles.
    ranked = with_window_measures(
        shared, ["asin"], ["rarity", "token"], max_overlap=row_number()
    )
    overlap = F.col("max_overlap")
    size = F.col("size")
    max_size = (overlap * (1 + 1 / threshold) - size + SLACK).alias("max_size")
    prefixes = ranked.where(overlap >= size * threshold - SLACK)
    return prefixes.select(
        "asin", "size", max_size, "alone", F.col("token").alias("bucket")
    )


def _choose_band_params(
    unmatched: DataFrame, pending_candidates: DataFrame, threshold: float
) -> DataFrame:
    """Choose an LSH ``width`` to split each unresolved bucket, and ``bands`` for ``MISS_RATE``."""
    probe_counts = (
        unmatched.groupBy("bucket")
        .count()
        .join(pending_candidates.select("bucket").distinct(), "bucket")
    )
    # Add one hash per doubling of the probe count, capped so that the number of bands grows no
    # faster than the cube root of that count.
    hashes_per_doubling = min(1.0, -1 / 3 / math.log2(threshold))
    width = F.ceil(F.log2(F.col("count") + 1) * hashes_per_doubling).cast("int")
    num_bands = F.ceil(
        F.log(F.lit(MISS_RATE)) / F.log1p(-F.pow(F.lit(threshold), width))
    )
    return probe_counts.select("bucket", width.alias("width"), num_bands.alias("bands"))


def _split_buckets_by_band(
    large_buckets: DataFrame, tokens: DataFrame, max_width: int
) -> DataFrame:
    """Split each bucket into sub-buckets by MinHash signature, once per band."""
    band_counts = large_buckets.groupBy("asin").agg(F.max("bands").alias("bands"))
    band = F.explode(F.sequence(F.lit(1), "bands")).alias("band")
    signatures = (
        lookup(tokens, band_counts, ["asin"])
        .select("asin", "token", band)
        .groupBy("asin", "band")
        .agg(minhash_signature(F.xxhash64("band", "token"), max_width).alias("minima"))
    )
    entries = large_buckets.select("*", band).join(signatures, ["asin", "band"])
    bucket = F.xxhash64("bucket", F.slice("minima", 1, F.col("width"))).alias("bucket")
    return entries.select("asin", "size", "max_size", "alone", "settled", bucket)


def _assign_waves(entries: DataFrame) -> DataFrame:
    """Add ``wave``, the batch in which each set becomes a candidate within its bucket."""
    bucket_counts = entries.groupBy("bucket", "size").agg(F.count("*").alias("crowd"))
    # Hashing only the ASIN gives a set the same relative position in every bucket, so buckets
    # yield the same candidates rather than each adding different ones.
    position = F.pmod(F.xxhash64("asin"), 1 << 52) / (1 << 52) * F.col("crowd")
    wave = F.ceil(F.log(float(WAVE_GROWTH), F.floor(position / FIRST_WAVE) + 1))
    return lookup(entries, bucket_counts, ["bucket", "size"]).withColumn("wave", wave)


def _candidates(probes: DataFrame, index: DataFrame) -> DataFrame:
    candidates = index.selectExpr(
        "bucket",
        "asin AS partner_asin",
        "size AS partner_size",
        "max_size AS partner_max_size",
    )
    return (
        lookup(probes, candidates, ["bucket"])
        .where(
            "asin <> partner_asin AND partner_size <= max_size AND size <= partner_max_size"
        )
        .selectExpr(
            "least(asin, partner_asin) AS a",
            "greatest(asin, partner_asin) AS b",
            "size + partner_size AS sizes",
        )
        .distinct()
    )


def _best_partners(pairs: DataFrame, shared: DataFrame, threshold: float) -> DataFrame:
    """Verify each candidate pair's Jaccard similarity once and return the best match per CD."""
    left_tokens = lookup(pairs, shared.selectExpr("asin AS a", "token"), ["a"])
    return (
        left_tokens.join(
            shared.selectExpr("asin AS b", "token"), ["b", "token"], "left_semi"
        )
        .groupBy(*pairs.columns)
        .agg((F.count("*") / (F.col("sizes") - F.count("*"))).alias("similarity"))
        .where(F.col("similarity") >= threshold)
        .selectExpr("similarity", "stack(2, a, b, b, a) AS (asin, partner_asin)")
        .groupBy("asin")
        .agg(F.max(F.struct("similarity", "partner_asin")).alias("best"))
        .select("asin", "best.partner_asin", "best.similarity")
    )
