"""Find data quality issues that pass validation: gaps, duplicate releases and artist variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.functions.fingerprints import member_hashes, set_fingerprint
from jewelcase.functions.text import lower_and_trim, normalize_text
from jewelcase.operators import views
from jewelcase.operators.components import connected_components, links_by_shared_key
from jewelcase.operators.ordered import with_window_measures, previous_value
from jewelcase.operators.skew import aggregate_by_struct, lookup, repartition_for_fanout
from jewelcase.operators.views import DISC_KEY
from jewelcase.schema import DISC, TRACK
from jewelcase.scratch import materialize


def find_gaps(catalog: Catalog) -> DataFrame:
    """Find empty CDs and discs, gaps in disc and track numbering, and duplicate track numbers.

    Disc and track sequences are checked together, with each CD's disc numbers grouped under a null
    ``disc_number``. Gaps are detected by comparing adjacent numbers, without generating the
    missing values.
    """
    cds = catalog.cd.select("asin")
    discs = views.to_common_names(catalog.disc, DISC)
    tracks = views.to_common_names(catalog.track, TRACK)
    number_counts = materialize(
        views.union_all(
            discs.selectExpr("asin", "disc_number AS number"),
            tracks.selectExpr(*DISC_KEY, "track_number AS number"),
        )
        .groupBy(*DISC_KEY, "number")
        .agg(F.count("*").alias("holders"))
    )
    with_previous = with_window_measures(
        number_counts, DISC_KEY, ["number"], previous=previous_value("number")
    )
    gaps = (
        with_previous.fillna(0, ["previous"])
        .where("number - 1 > previous")
        .selectExpr(
            "asin",
            "if(disc_number IS NULL, 'missing_discs', 'missing_tracks') AS finding",
            "disc_number",
            "previous + 1 AS from_number",
            "number - 1 AS to_number",
        )
    )
    duplicate_numbers = number_counts.where(
        "holders > 1 AND disc_number IS NOT NULL"
    ).selectExpr(
        *DISC_KEY,
        "'shared_number' AS finding",
        "number AS from_number",
        "number AS to_number"
    )
    parents = views.union_all(cds, discs)
    empty_parents = lookup(
        parents,
        number_counts.select(*DISC_KEY).distinct(),
        DISC_KEY,
        "left_anti",
        match_nulls=True,
    ).selectExpr(
        *DISC_KEY, "if(disc_number IS NULL, 'no_discs', 'no_tracks') AS finding"
    )
    return views.union_all(gaps, duplicate_numbers, empty_parents)


def find_duplicate_releases(catalog: Catalog) -> DataFrame:
    """Find CDs with the same artist and track list, ignoring case and surrounding spaces."""
    fingerprints = _fingerprint_tracks(
        catalog.track, ["asin"], ["disc_number", "track_number"]
    )
    release_key = F.struct(lower_and_trim("artist").alias("artist"), "content").alias(
        "release"
    )
    editions = materialize(
        catalog.cd.join(fingerprints, "asin").select(
            "asin", "low_new_price", release_key
        )
    )
    releases = aggregate_by_struct(
        editions,
        "release",
        F.min("asin").alias("release_asin"),
        F.count("*").alias("editions"),
        F.min_by("asin", F.struct("low_new_price", "asin")).alias("cheapest_asin"),
    )
    duplicates = releases.where("editions > 1")
    return lookup(editions, duplicates, ["release"]).drop("release", "low_new_price")


def find_release_families(catalog: Catalog) -> DataFrame:
    """Assign each CD to a family: a connected component of CDs linked by matching disc content."""
    cds = catalog.cd.selectExpr("asin AS node")
    fingerprints = _fingerprint_tracks(catalog.track, DISC_KEY, ["track_number"])
    node_keys = lookup(
        fingerprints.selectExpr("asin AS node", "content AS key"),
        cds,
        ["node"],
        "left_semi",
    )
    labelled = _with_components(cds, node_keys)
    families = labelled.groupBy("component").agg(
        F.min("node").alias("family_asin"), F.count("*").alias("family_size")
    )
    return lookup(labelled, families, ["component"]).selectExpr(
        "node AS asin", "family_asin", "family_size"
    )


def cluster_artists(cd: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster artist name variants, using the spelling with the most CDs as the canonical name.

    Spellings are linked if their normalized forms are equal, or are both at least ``min_length``
    long with an edit distance of 1. Blocking keys are generated by substituting or inserting a
    wildcard at each position. Two forms share a key if and only if they are linked, so no pairwise
    comparison is needed.
    """
    spellings = materialize(
        cd.groupBy("artist")
        .agg(F.count("*").alias("cds"))
        .withColumn("node", normalize_text("artist"))
    )
    normalized_names = repartition_for_fanout(
        spellings.select("node").where(F.length("node") >= min_length), "node"
    )
    # Even positions insert a wildcard between characters; odd positions replace a character.
    positions = normalized_names.distinct().selectExpr(
        "node", "explode(sequence(0, 2 * length(node))) AS place"
    )
    blocking_keys = positions.selectExpr(
        "node",
        "struct(left(node, place div 2), substr(node, (place + 3) div 2)) AS key",
    )
    labelled = _with_components(spellings, blocking_keys)
    clusters = labelled.groupBy("component").agg(
        F.min_by("artist", F.struct(-F.col("cds"), "artist")).alias("canonical_artist"),
        F.count("*").alias("spelling_count"),
        F.sum("cds").alias("cd_count"),
    )
    return lookup(labelled, clusters, ["component"]).drop("node", "cds", "component")


def _fingerprint_tracks(
    track: DataFrame, keys: list[str], number_cols: list[str]
) -> DataFrame:
    """Fingerprint each ``keys`` group's track set by ``number_cols`` and case-insensitive title."""
    normalized = views.to_common_names(track, TRACK).withColumn(
        "title", lower_and_trim("title")
    )
    track_hashes = normalized.select(
        *keys, *member_hashes(*number_cols, "title")
    ).distinct()
    return track_hashes.groupBy(*keys).agg(set_fingerprint().alias("content"))


def _with_components(df: DataFrame, node_keys: DataFrame) -> DataFrame:
    """Add each row's connected ``component``, linking ``node`` values that share a ``key``."""
    components = connected_components(links_by_shared_key(node_keys))
    labelled = lookup(df, components, ["node"], "left")
    return materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
