"""Match staged CDs to stored CDs of the same release that have a different ASIN and spelling.

No manual labeling is needed. A staged CD whose ASIN is already stored provides a positive example,
and its candidates from other releases provide hard negatives. A logistic regression is trained on
the similarity features of those pairs, and then scores the remaining staged CDs.

Stored editions with identical names and tracks are grouped into one *description*, which resolves
to the edition nearest in price. Candidate pairs come from LSH blocking, where each blocking key is
a band of MinHash values of the track titles or names. A block with more than ``CROWD`` CDs on both
sides is split on additional values, in several independent ways, until it is small enough. No
member is discarded, and placeholder track lists never cause a full cross join.

Candidate pairs far outnumber CDs, so the model is trained first and the other pairs are pruned
during the block join unless the learned weights could still give them the minimum score.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.functions.fingerprints import minhash_signature
from jewelcase.functions.text import clean_asin, normalize_text
from jewelcase.operators.ordered import with_window_measures, last_non_null
from jewelcase.operators.skew import (
    broadcast_if_small,
    lookup,
    split_hot_groups,
    repartition_for_fanout,
)
from jewelcase.operators.views import union_all
from jewelcase.scratch import materialize_as_table

FEATURES = ["artist", "title", "label", "tracks", "price"]
# The prior: one weight per feature, and the intercept. It counts as PRIOR_EXAMPLES examples, so it
# determines the model when there is no training data and matters less as the data grows.
PRIOR_WEIGHTS = ([6.0, 6.0, 1.0, 6.0, 1.0], -15.0)
PRIOR_EXAMPLES = 20

TRACK_HASHES = 24
NAME_HASHES = 12
TRACK_BANDS = 4
NAME_BANDS = 6
CROWD = 16
WAYS = 4
DEPTH = 12
SKETCH_BITS = 4
ROWS_PER_SHARE = 50_000

_MEMBER = ["is_staged", "member"]
_ENTRY = "is_staged boolean, member bigint, block bigint"
_PROFILE_BYTES = f"""{8 * TRACK_HASHES}
    + octet_length(concat_ws('', asin, profile.artist, profile.title, profile.label))"""
# The set of words is unchanged if title and label are swapped.
_WORDS = "array_remove(split(concat_ws(' ', artist, title, label), ' '), '') AS words"


def match_releases(
    staged: Catalog, stored: Catalog, min_score: float = 0.5
) -> DataFrame:
    """Return the best match scoring at least ``min_score`` for each staged CD row with a new ASIN.

    The result has ``row_id, staged_asin, stored_asin, match_score`` and a similarity from 0 to 1
    for each of ``FEATURES``.
    """
    profiles = materialize_as_table(_build_profiles(staged, stored))
    staged_cds = profiles.where("row_id IS NOT NULL").drop("description")
    stored_cds = (
        profiles.where("row_id IS NULL")
        .drop("row_id")
        .withColumnRenamed("asin", "stored_asin")
    )
    members = _build_members(staged_cds, stored_cds)
    entries = _build_blocking_index(members)

    track_hashes = stored_cds.selectExpr(
        "stored_asin AS asin", "xxhash64(profile.tracks) AS namesake"
    )
    staged_cds = materialize_as_table(
        lookup(staged_cds, track_hashes, ["asin"], "left")
    )
    known = staged_cds.where("namesake IS NOT NULL")
    unknown = staged_cds.where("namesake IS NULL")
    known = broadcast_if_small(known, F.expr(_PROFILE_BYTES))
    examples = _compute_pair_features(
        _candidates(entries, known), known, stored_cds
    ).where("is_match IS NOT NULL")
    score = partial(
        _match_probability,
        *_fit_weights(materialize_as_table(examples.select("is_match", *FEATURES))),
    )

    with_sketches = lookup(entries, _build_sketches(members), _MEMBER)
    candidates = _candidates(with_sketches, unknown).where(
        _can_reach_min_score(score, min_score)
    )
    pairs = materialize_as_table(
        _compute_pair_features(candidates.drop("a", "b"), unknown, stored_cds)
    )
    scored = pairs.withColumn(
        "match_score", score(**{name: F.col(name) for name in FEATURES})
    )
    match = F.struct("staged_asin", "stored_asin", "match_score", *FEATURES)
    sort_key = F.expr("struct(-match_score, -label, -price, stored_asin)")
    return (
        scored.where(F.col("match_score") >= min_score)
        .groupBy("row_id")
        .agg(F.min_by(match, sort_key).alias("best"))
        .select("row_id", "best.*")
        .withColumnsRenamed({name: f"{name}_agreement" for name in FEATURES})
    )


def _build_profiles(staged: Catalog, stored: Catalog) -> DataFrame:
    """Return ``row_id, asin, description, profile`` for all CDs. Stored CDs have a null row id."""
    cds = union_all(staged.cd, stored.cd).select(
        "row_id",
        F.isnotnull("row_id").alias("is_staged"),
        clean_asin().alias("asin"),
        *(normalize_text(name).alias(name) for name in ("artist", "title", "label")),
        F.col("low_new_price").cast("double").alias("price"),
    )
    track_signatures = (
        union_all(staged.track, stored.track)
        .dropna(subset="title")
        .select(
            "row_id", "cd_asin", F.xxhash64(normalize_text("title")).alias("member")
        )
        .groupBy(
            F.isnotnull("row_id").alias("is_staged"),
            clean_asin("cd_asin").alias("asin"),
        )
        .agg(minhash_signature("member", TRACK_HASHES).alias("tracks"))
    )
    return lookup(cds, track_signatures, ["is_staged", "asin"], "left").selectExpr(
        "row_id",
        "asin",
        "xxhash64(artist, title, label, tracks) AS description",
        "struct(artist, title, label, price, tracks) AS profile",
    )


def _build_members(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``is_staged, member`` and profile fields for each staged CD and stored description."""
    descriptions = materialize_as_table(
        stored.drop("stored_asin").dropDuplicates(["description"])
    )
    return union_all(
        staged.selectExpr("true AS is_staged", "row_id AS member", "profile.*"),
        descriptions.selectExpr(
            "false AS is_staged", "description AS member", "profile.*"
        ),
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Return one ``is_staged, member, block`` row per member and LSH band."""
    name_signature = f"""transform(sequence(1, {NAME_HASHES}),
        place -> array_min(transform(words, word -> xxhash64(place, word)))) AS names"""
    bands = [f"slice(tracks, {1 + 3 * i}, 3)" for i in range(TRACK_BANDS)]
    bands += [f"slice(names, {1 + 2 * i}, 2)" for i in range(NAME_BANDS)]
    block_keys = ", ".join(f"nvl2({band}, xxhash64({band}), NULL)" for band in bands)
    with_signatures = members.selectExpr("*", _WORDS).selectExpr("*", name_signature)
    return with_signatures.selectExpr(
        *_MEMBER, f"explode(array({block_keys})) AS block"
    ).dropna()


def _flag_oversized_blocks(entries: DataFrame) -> DataFrame:
    """Keep blocks with both staged and stored members, flagging oversized ones ``is_crowded``."""
    min_side_count = F.least(
        F.count_if("is_staged"), F.count_if(~F.col("is_staged"))
    ).alias("fewer")
    sizes = entries.groupBy("block").agg(min_side_count).where("fewer > 0")
    return lookup(
        entries, sizes.selectExpr("block", f"fewer > {CROWD} AS is_crowded"), ["block"]
    )


def _split_oversized_blocks(oversized: DataFrame, members: DataFrame) -> DataFrame:
    """Split oversized blocks in ``WAYS`` independent ways, until each sub-block is small enough.

    Sub-blocks are keyed by MinHash values of the words, their character trigrams and the track
    list. Members that share all ``DEPTH`` values are indistinguishable and stay in one sub-block,
    whatever its size.

    A sub-block that fits in one task is fully split there. Larger ones are first split on one more
    value.
    """
    shingles = """concat(
        flatten(transform(words, word -> transform(
            sequence(1, length(word)), at -> xxhash64(substr(' ' || word || ' ', at, 3))))),
        ifnull(tracks, array())) AS traits"""
    # Values are only compared within a sub-block, so their lower 32 bits are enough.
    minhashes = f"""transform(sequence(1, {DEPTH}), depth -> int(shiftright(shiftleft(
        array_min(transform(traits, trait -> xxhash64(way, depth, trait))), 32), 32))) AS values"""
    parent_blocks = oversized.groupBy(*_MEMBER).agg(
        F.collect_list("block").alias("wholes")
    )
    tokenized = members.selectExpr(*_MEMBER, _WORDS, "slice(tracks, 1, 4) AS tracks")
    sub_blocks = (
        repartition_for_fanout(tokenized.join(parent_blocks, _MEMBER), *_MEMBER)
        .selectExpr(*_MEMBER, "wholes", shingles)
        .selectExpr("*", f"explode(sequence(1, {WAYS})) AS way")
        .selectExpr(*_MEMBER, "wholes", "way", minhashes)
        .selectExpr("*", "explode(wholes) AS whole")
        .withColumn("block", F.xxhash64("whole", "way"))
    )
    next_level_exprs = [
        "xxhash64(block, values[0]) AS block",
        f"slice(values, 2, {DEPTH}) AS values",
    ]
    results = []
    for depth in range(1, DEPTH + 1):
        sub_blocks = materialize_as_table(
            sub_blocks.selectExpr(*_MEMBER, *next_level_exprs)
        )
        split = split_hot_groups(sub_blocks, ["block"])
        bucket = F.pmod("block", sub_blocks.count() // ROWS_PER_SHARE + 1)
        results.append(
            split.ordinary.groupBy(bucket).applyInArrow(_split_blocks_locally, _ENTRY)
        )
        if split.hot is None:
            break
        hot = _flag_oversized_blocks(split.hot)
        results.append(
            hot.where(f"NOT is_crowded OR {depth} = {DEPTH}").select(*_MEMBER, "block")
        )
        sub_blocks = hot.where("is_crowded")
    return union_all(*results)


def _split_blocks_locally(parts: pa.Table) -> pa.Table:
    """Split complete sub-blocks in memory on successive ``values`` while they are oversized."""
    is_staged = parts["is_staged"].to_numpy()
    blocks = parts["block"].to_numpy().copy()
    minhashes = (
        parts["values"].combine_chunks().flatten().to_numpy().reshape(len(parts), -1)
    )

    def count_smaller_side(rows: np.ndarray) -> np.ndarray:
        _, block_index, sizes = np.unique(
            blocks[rows], return_inverse=True, return_counts=True
        )
        staged_counts = np.bincount(block_index, is_staged[rows])
        return np.minimum(staged_counts, sizes - staged_counts)[block_index]

    oversized_rows = all_rows = np.arange(len(parts))
    for minhash in minhashes.T:
        oversized_rows = oversized_rows[count_smaller_side(oversized_rows) > CROWD]
        # Both are already hashes, so an odd multiplier is enough to combine them.
        blocks[oversized_rows] = (
            blocks[oversized_rows] * 1_000_003 + minhash[oversized_rows]
        )
    entries = parts.select(_MEMBER).append_column("block", pa.array(blocks))
    return entries.filter(count_smaller_side(all_rows) > 0)


def _build_blocking_index(members: DataFrame) -> DataFrame:
    """Return ``is_staged, member, block`` for blocks with both sides, splitting oversized ones."""
    entries = materialize_as_table(_flag_oversized_blocks(_assign_blocks(members)))
    oversized = entries.where("is_crowded").drop("is_crowded")
    entries = entries.where("NOT is_crowded").drop("is_crowded")
    if not oversized.isEmpty():
        entries = entries.unionByName(
            materialize_as_table(_split_oversized_blocks(oversized, members))
        )
    return entries


def _candidates(entries: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the distinct ``row_id, description`` pairs sharing a block, for the CDs in ``staged``.

    If the entries have a ``sketch``, the staged one is returned as ``a``, the stored one as ``b``.
    """
    staged_entries = entries.where("is_staged").withColumnsRenamed(
        {"member": "row_id", "sketch": "a"}
    )
    staged_entries = lookup(
        staged_entries, staged.select("row_id"), ["row_id"], "left_semi"
    )
    stored_entries = entries.where("NOT is_staged").drop("is_staged")
    stored_entries = stored_entries.withColumnsRenamed(
        {"member": "description", "sketch": "b"}
    )
    return (
        lookup(staged_entries, stored_entries, ["block"])
        .drop("is_staged", "block")
        .distinct()
    )


def _build_sketches(members: DataFrame) -> DataFrame:
    """Build each member's ``sketch`` from its names and the low bits of its track MinHashes."""
    bit_exprs = ", ".join(
        f"aggregate(tracks, 0, (bits, value) -> bits * 2 + getbit(value, {i})) AS bits_{i}"
        for i in range(SKETCH_BITS)
    )
    return members.selectExpr(
        *_MEMBER, f"struct(artist, title, label, {bit_exprs}) AS sketch"
    )


def _can_reach_min_score(score: Callable[..., Column], min_score: float) -> Column:
    """Check whether the score's upper bound for sketches ``a`` and ``b`` reaches ``min_score``.

    Hashes that differ in any bit are unequal, so sketches never underestimate track similarity.
    The cheap checks run first, which avoids computing edit distances for most pairs.
    """
    a, b = F.col("a"), F.col("b")
    diff_mask = " | ".join(f"(a.bits_{i} ^ b.bits_{i})" for i in range(SKETCH_BITS))
    tracks = (TRACK_HASHES - F.bit_count(F.expr(diff_mask))) / TRACK_HASHES
    upper_bounds = _content_similarities(a, b, tracks)
    tracks = F.coalesce(tracks, F.lit(1.0))
    return (
        (score(tracks=tracks) >= min_score)
        & (score(tracks=tracks, artist=upper_bounds["artist"]) >= min_score)
        & (score(**upper_bounds) >= min_score)
    )


def _match_probability(
    weights: list[float], intercept: float, **agreements: Column
) -> Column:
    """Return the match probability. Omitted features default to a similarity of 1."""
    terms = (
        weight * agreements.get(name, F.lit(1.0))
        for name, weight in zip(FEATURES, weights)
    )
    return 1 / (1 + F.exp(-sum(terms, intercept)))


def _nearest_editions(
    candidates: DataFrame, staged: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return ``row_id, stored_asin`` for each candidate description's edition nearest in price.

    An edition's price range starts at the midpoint between it and the next cheaper edition. Each
    window partition holds one description's distinct prices, so the price type bounds its size.
    """
    editions = stored.groupBy("description", F.col("profile.price").alias("price")).agg(
        F.min("stored_asin").alias("edition")
    )
    prev_price = F.lag("price").over(Window.partitionBy("description").orderBy("price"))
    boundaries = editions.withColumn(
        "price", F.sqrt((prev_price + 1) * (F.col("price") + 1)) - 1
    )
    staged_prices = lookup(
        candidates, staged.selectExpr("row_id", "profile.price"), ["row_id"]
    )
    merged = materialize_as_table(union_all(boundaries, staged_prices))
    order_by = ["price", "row_id"]
    matched = with_window_measures(
        merged, ["description"], order_by, stored_asin=last_non_null("edition")
    )
    return matched.where("row_id IS NOT NULL").select("row_id", "stored_asin")


def _compute_pair_features(
    candidates: DataFrame, staged: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compute ``FEATURES`` for candidate pairs, plus ``is_match`` where the ASINs determine it."""
    candidates = _nearest_editions(candidates, staged, stored)
    same_asin = staged.where("namesake IS NOT NULL").selectExpr(
        "row_id", "asin AS stored_asin"
    )
    pairs = repartition_for_fanout(
        union_all(candidates, same_asin), "row_id", "stored_asin"
    ).distinct()
    pairs = lookup(pairs, stored.withColumnRenamed("profile", "b"), ["stored_asin"])
    return lookup(pairs, staged.withColumnRenamed("profile", "a"), ["row_id"]).select(
        "row_id",
        F.col("asin").alias("staged_asin"),
        "stored_asin",
        # Another edition with the same tracks is neither a positive nor a negative example.
        F.expr("""CASE WHEN asin = stored_asin THEN 1.0D
                    WHEN namesake <> xxhash64(b.tracks) THEN 0.0D
               END AS is_match"""),
        *_feature_similarities(F.col("a"), F.col("b")),
    )


def _feature_similarities(a: Column, b: Column) -> list[Column]:
    """Return the similarity of two profiles for each of ``FEATURES``."""
    tracks = F.array_size(F.array_intersect(a.tracks, b.tracks)) / TRACK_HASHES
    price_ratio = (F.least(a.price, b.price) + 1) / (F.greatest(a.price, b.price) + 1)
    similarities = _content_similarities(a, b, tracks)
    similarities["price"] = F.when(
        (a.price >= 0) & (b.price >= 0), price_ratio
    ).otherwise(0.5)
    return [similarities[name].alias(name) for name in FEATURES]


def _content_similarities(a: Column, b: Column, tracks: Column) -> dict[str, Column]:
    """Return the similarity of every feature except price, allowing for swapped title and label."""

    def score_alignment(title: Column, label: Column) -> Column:
        title_sim = _edit_similarity(a.title, title)
        label_sim = _edit_similarity(a.label, label)
        return F.struct(
            (title_sim + label_sim).alias("total"),
            title_sim.alias("title"),
            label_sim.alias("label"),
        )

    best = F.greatest(
        score_alignment(b.title, b.label), score_alignment(b.label, b.title)
    )
    return {
        "artist": _edit_similarity(a.artist, b.artist),
        "title": best.title,
        "label": best.label,
        # Fall back to title similarity when there are no tracks to compare.
        "tracks": F.coalesce(tracks, best.title**4),
    }


def _edit_similarity(a: Column, b: Column) -> Column:
    """Return 1 minus the normalized Levenshtein distance, or 0.5 if either string is missing."""
    distance = F.try_divide(F.levenshtein(a, b), F.greatest(F.length(a), F.length(b)))
    return F.coalesce(1 - distance, F.lit(0.5))


def _fit_weights(examples: DataFrame) -> tuple[list[float], float]:
    """Fit an intercept and non-negative weights, so that higher similarity never lowers a score."""
    class_counts = dict(examples.groupBy("is_match").count().collect())
    negative_class_weight = (class_counts.get(1.0, 0) + 1) / (
        class_counts.get(0.0, 0) + 1
    )
    weighted = examples.select(
        "is_match",
        F.array(*FEATURES).alias("features"),
        F.when(F.col("is_match") == 1, 1.0)
        .otherwise(negative_class_weight)
        .alias("weight"),
    ).unionByName(_build_prior_examples(examples.sparkSession))
    model = LogisticRegression(
        labelCol="is_match",
        weightCol="weight",
        maxIter=30,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(FEATURES), [0.0] * len(FEATURES)
        ),
    ).fit(weighted.withColumn("features", array_to_vector("features")))
    return model.coefficients.toArray().tolist(), model.intercept


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build a grid of positive and negative examples, weighted as ``PRIOR_WEIGHTS`` predicts."""
    (weights, intercept), rows = PRIOR_WEIGHTS, []
    grid = list(product([0.6, 0.8, 1.0], repeat=len(FEATURES)))
    for point in grid:
        match_prob = 1 / (1 + math.exp(-intercept - math.sumprod(weights, point)))
        for label, class_prob in ((1.0, match_prob), (0.0, 1 - match_prob)):
            weight = class_prob * PRIOR_EXAMPLES / len(grid)
            rows.append({"is_match": label, "features": point, "weight": weight})
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
