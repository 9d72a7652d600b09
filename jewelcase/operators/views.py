"""Views over the whole catalogue: counts, listings, and nested and flattened forms.

Child tables are aggregated before they are joined, so both sides of a join have one row per CD.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.operators.ordered import number_rows
from jewelcase.operators.skew import lookup
from jewelcase.schema import CD, DISC, TRACK, Table

DISC_KEY = ["asin", "disc_number"]
ROW_KEY = ["table_name", "asin", "disc_number", "track_number", "title"]
LISTING_COLUMNS = [
    "asin",
    "artist",
    "cdtitle",
    "label",
    "newprice",
    "usedprice",
    "disccnt",
]
LISTING_ORDER = ["artist", "cdtitle", "asin"]
LISTING_ALIASES = {
    "title": "cdtitle",
    "low_new_price": "newprice",
    "low_used_price": "usedprice",
}

_COMMON_NAMES = {
    CD: {},
    DISC: {"cd_asin": "asin", "number": "disc_number"},
    TRACK: {"cd_asin": "asin", "number": "track_number"},
}


def to_common_names(df: DataFrame, table: Table) -> DataFrame:
    """Rename a table's key columns to ``asin``, ``disc_number`` and ``track_number``."""
    return df.withColumnsRenamed(_COMMON_NAMES[table])


def to_stored_names(df: DataFrame, table: Table) -> DataFrame:
    """Restore the stored column names, reversing :func:`to_common_names`."""
    return df.withColumnsRenamed(
        {new: old for old, new in _COMMON_NAMES[table].items()}
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_per_cd(child_df: DataFrame, count_col: str) -> DataFrame:
    return child_df.groupBy(F.col("cd_asin").alias("asin")).agg(
        F.count("*").alias(count_col)
    )


def tracks_per_disc(track_df: DataFrame) -> DataFrame:
    return (
        to_common_names(track_df, TRACK)
        .groupBy(*DISC_KEY)
        .agg(F.count("*").alias("track_count"))
    )


def join_cds_with_discs(catalog: Catalog) -> DataFrame:
    """Return one row per disc, with its CD's columns."""
    disc_df = to_common_names(catalog.disc, DISC)
    return lookup(disc_df, catalog.cd, ["asin"]).select(*CD.columns, "disc_number")


def cd_with_disccnt(catalog: Catalog) -> DataFrame:
    """Return the CDs that have at least one disc, with their disc counts."""
    return catalog.cd.join(count_per_cd(catalog.disc, "disccnt"), "asin")


def with_disc_and_track_counts(catalog: Catalog) -> DataFrame:
    """Return all CDs with ``disc_count`` and ``track_count``, which may be 0."""
    return (
        catalog.cd.join(count_per_cd(catalog.disc, "disc_count"), "asin", "left")
        .join(count_per_cd(catalog.track, "track_count"), "asin", "left")
        .fillna(0, ["disc_count", "track_count"])
    )


def listing(catalog: Catalog) -> DataFrame:
    """Return the CDs that have at least one disc, using the report column names."""
    return (
        cd_with_disccnt(catalog)
        .withColumnsRenamed(LISTING_ALIASES)
        .select(*LISTING_COLUMNS)
    )


def numbered_listing(catalog: Catalog, count_tracks: bool = False) -> DataFrame:
    """Return the listing with ``row_no`` by artist, title and ASIN, and optionally ``trackcnt``."""
    listing_df = listing(catalog)
    if count_tracks:
        track_counts_df = count_per_cd(catalog.track, "trackcnt")
        listing_df = listing_df.join(track_counts_df, "asin", "left").fillna(
            0, ["trackcnt"]
        )
    return number_rows(listing_df, LISTING_ORDER, "row_no")


def left_join_discs_with_tracks(catalog: Catalog) -> DataFrame:
    """Left-join discs to their tracks. A disc without tracks appears once, with nulls.

    Implemented as the union of an inner join and an anti-join, because Spark cannot split a skewed
    partition (a disc with very many tracks) on the nullable side of an outer join.
    """
    disc_df = to_common_names(catalog.disc, DISC)
    track_df = to_common_names(catalog.track, TRACK)
    unmatched_df = disc_df.join(
        track_df.select(*DISC_KEY).distinct(), DISC_KEY, "left_anti"
    )
    return union_all(lookup(track_df, disc_df, DISC_KEY), unmatched_df)


def one_row_per_track(catalog: Catalog) -> DataFrame:
    """Join each track to its CD. A CD or disc without child rows appears once, with nulls."""
    disc_tracks_df = left_join_discs_with_tracks(catalog).withColumnRenamed(
        "title", "track_title"
    )
    unmatched_df = catalog.cd.join(
        count_per_cd(catalog.disc, "discs"), "asin", "left_anti"
    )
    return union_all(lookup(disc_tracks_df, catalog.cd, ["asin"]), unmatched_df).select(
        *catalog.cd.columns, "disc_number", "track_number", "track_title"
    )


def all_rows(catalog: Catalog) -> DataFrame:
    """Union the three tables into one DataFrame, with each row's source in ``table_name``."""
    combined_df = union_all(
        *(
            to_common_names(df, table).withColumn("table_name", F.lit(table.name))
            for table, df in catalog
        )
    )
    return combined_df.select(
        *ROW_KEY, *(name for name in combined_df.columns if name not in ROW_KEY)
    )


def diff_catalogs(before: Catalog, after: Catalog) -> DataFrame:
    """Return the rows found in only one catalogue, with ``change`` set to ``removed`` or ``added``.

    A CD whose prices changed appears as both.
    """
    before_df = all_rows(before).withColumn("sign", F.lit(-1))
    combined_df = before_df.unionByName(all_rows(after).withColumn("sign", F.lit(1)))
    columns = before_df.drop("sign").columns
    diff_df = (
        combined_df.groupBy(*columns)
        .agg(F.sum("sign").alias("balance"))
        .where("balance <> 0")
    )
    return diff_df.selectExpr("if(balance > 0, 'added', 'removed') AS change", *columns)
