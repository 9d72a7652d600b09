"""Run catalogue lookups for a single request or an entire request log.

A single key becomes a filter pushed down to the Parquet scans. A DataFrame of keys becomes a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.functions.text import clean_asin
from jewelcase.operators import nesting, views
from jewelcase.operators.ordered import with_window_measures, row_number
from jewelcase.operators.skew import lookup
from jewelcase.operators.views import DISC_KEY
from jewelcase.schema import DISC, TRACK
from jewelcase.scratch import materialize_as_table

# A single ASIN, or any DataFrame with an ``asin`` column.
Asins = str | DataFrame

ARGUMENT_COLUMNS = ["request_type", "asin", "disc_number", "artist"]


def filter_by_request_type(requests: DataFrame, *request_types: str) -> DataFrame:
    """Filter requests by exact type and clean their ASINs. Duplicates are preserved."""
    filtered = requests.where(F.col("request_type").isin(*request_types))
    return filtered.withColumn("asin", clean_asin())


def distinct_asins(catalog: Catalog, asins: Asins) -> DataFrame:
    """Clean and deduplicate the requested ASINs, dropping nulls."""
    if isinstance(asins, str):
        asins = catalog.cd.sparkSession.sql("SELECT ? AS asin", [asins])
    return asins.select(clean_asin().alias("asin")).dropna().distinct()


def materialize_asins(catalog: Catalog, asins: Asins) -> Asins:
    """Materialize a DataFrame's :func:`distinct_asins` to avoid rescanning the request log."""
    return (
        asins
        if isinstance(asins, str)
        else materialize_as_table(distinct_asins(catalog, asins))
    )


def filter_catalog(catalog: Catalog, asins: Asins) -> Catalog:
    """Filter every catalogue table to the requested ASINs."""
    if isinstance(asins, str):
        return catalog.map(
            lambda df, table: df.where(F.col(table.asin) == asins.rstrip(" "))
        )
    requested_asins = distinct_asins(catalog, asins)
    return catalog.map(
        lambda df, table: lookup(
            df, requested_asins.toDF(table.asin), [table.asin], "left_semi"
        )
    )


def find_cds(catalog: Catalog, asins: Asins) -> DataFrame:
    """Return the listing row for each request matching a CD with discs, request columns first."""
    if isinstance(asins, str):
        return views.listing(filter_catalog(catalog, asins))
    matched = lookup(
        asins.withColumn("asin", clean_asin()), views.listing(catalog), ["asin"]
    )
    return matched.select(*asins.drop("asin").columns, *views.LISTING_COLUMNS)


def find_details(catalog: Catalog, asins: Asins) -> DataFrame:
    """Return one nested record per requested ASIN. For unlisted CDs, only ``asin`` is non-null."""
    asins = materialize_asins(catalog, asins)
    records = nesting.details(filter_catalog(catalog, asins))
    return distinct_asins(catalog, asins).join(records, "asin", "left")


def find_discs(catalog: Catalog, asins: Asins) -> DataFrame:
    """Return the requested CDs' discs, with ``disc_pos`` assigned by ascending disc number."""
    discs = views.to_common_names(filter_catalog(catalog, asins).disc, DISC)
    numbered = with_window_measures(
        discs, ["asin"], ["disc_number"], disc_pos=row_number()
    )
    return numbered.selectExpr("asin", "int(disc_pos) AS disc_pos", "disc_number")


def find_tracks(catalog: Catalog, discs: tuple[str, int] | DataFrame) -> DataFrame:
    """Return tracks numbered in play order for an ``(asin, disc_number)`` or a table of them."""
    if isinstance(discs, tuple):
        asin, disc_number = discs
        cd_tracks = views.to_common_names(filter_catalog(catalog, asin).track, TRACK)
        tracks = cd_tracks.where(F.col("disc_number") == disc_number)
    else:
        requested_discs = discs.select(
            clean_asin().alias("asin"), "disc_number"
        ).distinct()
        tracks = lookup(
            views.to_common_names(catalog.track, TRACK),
            requested_discs,
            DISC_KEY,
            "left_semi",
        )
    numbered = with_window_measures(
        tracks, DISC_KEY, ["track_number", "title"], track_pos=row_number()
    )
    return numbered.selectExpr(
        *DISC_KEY,
        "int(track_pos) AS track_pos",
        "track_number AS tracknum",
        "title AS tracktitle"
    )


def normalize_arguments(requests: DataFrame) -> DataFrame:
    """Clean each request's ASIN and null out the arguments that its type does not use."""
    request_type = F.col("request_type")
    return requests.withColumns(
        {
            "asin": F.when(request_type.isin("cd", "disc"), clean_asin()),
            "disc_number": F.when(request_type == "disc", F.col("disc_number")),
            "artist": F.when(request_type == "artist", F.col("artist")),
        }
    )


def get_answerable_requests(catalog: Catalog) -> DataFrame:
    """Return the ``ARGUMENT_COLUMNS`` of every CD, disc and artist request that would match."""
    keys_by_type = {
        "cd": views.cd_with_disccnt(catalog).select("asin"),
        "disc": views.tracks_per_disc(catalog.track).select(*DISC_KEY),
        "artist": catalog.cd.select("artist").distinct(),
    }
    return _union_by_request_type(keys_by_type)


def count_result_rows(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Count the result rows for each logged request.

    Statistics requests always return one row, even for an unknown artist. Unknown request types
    get a null count.
    """
    listed_cds = views.cd_with_disccnt(catalog)
    counts_by_type = {
        "cd": listed_cds.select("asin", F.lit(1).alias("size")),
        "disc": views.tracks_per_disc(catalog.track).withColumnRenamed(
            "track_count", "size"
        ),
        "list": listed_cds.agg(F.count("*").alias("size")),
    }
    join_keys = ["request_type", *DISC_KEY]
    distinct_requests = (
        normalize_arguments(requests).select("request_id", *join_keys).distinct()
    )
    return lookup(
        distinct_requests,
        _union_by_request_type(counts_by_type),
        join_keys,
        "left",
        match_nulls=True,
    ).selectExpr(
        "request_id",
        "request_type",
        """CASE WHEN request_type IN ('prices', 'artist') THEN 1
                WHEN request_type IN ('cd', 'disc', 'list') THEN coalesce(size, 0)
           END AS row_count""",
    )


def _union_by_request_type(dfs_by_type: dict[str, DataFrame]) -> DataFrame:
    return views.union_all(
        *(
            df.withColumn("request_type", F.lit(request_type))
            for request_type, df in dfs_by_type.items()
        )
    )
