"""Build one nested value per CD, with discs sorted by number and tracks by number, then title.

A CD too large for one task is range-partitioned into slices that are sorted and rendered in
parallel. A single task then merges only the few resulting fragments.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jewelcase.catalog import Catalog
from jewelcase.operators import views
from jewelcase.operators.skew import SLICE_COLUMN, slice_by_range, split_hot_groups
from jewelcase.operators.views import DISC_KEY, LISTING_COLUMNS
from jewelcase.schema import DISC, TRACK
from jewelcase.scratch import materialize

# Spark's size limit for a single value, and the overhead per nested track, excluding its title.
MAX_VALUE_BYTES = 2**31 - 16
TRACK_BYTES = 32

# Converts a sorted array of ``(number, title)`` track structs into a fragment of the CD's value.
Render = Callable[[Column], Column]


def render_discs(child_rows: DataFrame, render: Render) -> DataFrame:
    """Aggregate track and disc rows into ``asin, discs``.

    The input must use the common column names; a null title identifies a disc row. Each output disc
    has its ``number``, a count of matching ``disc_rows``, and its tracks as ordered ``fragments``.
    Raises a ``ValueError`` with the ASIN if a CD exceeds Spark's size limit for a single value.
    """
    track = F.when(
        F.isnotnull("title"), F.expr("struct(track_number AS number, title)")
    )
    fragment = render(F.sort_array(F.collect_list(track)))
    disc_row_count = F.count_if(F.isnull("title")).alias("disc_rows")

    split = split_hot_groups(child_rows, ["asin"])
    non_skewed = _aggregate_by_cd(split.ordinary, F.array(fragment), disc_row_count)
    if split.hot is None:
        return non_skewed
    sliced = slice_by_range(
        split.hot, [*DISC_KEY, "track_number", "title"], split.hot_rows
    )
    slice_fragments = materialize(
        sliced.apart()
        .groupBy(SLICE_COLUMN, *DISC_KEY)
        .agg(fragment.alias("fragment"), disc_row_count)
    )
    _validate_value_size(slice_fragments)
    sorted_fragments = F.sort_array(F.collect_list(F.struct(SLICE_COLUMN, "fragment")))[
        "fragment"
    ]
    return non_skewed.unionByName(
        _aggregate_by_cd(slice_fragments, sorted_fragments, F.sum("disc_rows"))
    )


def get_listing_with_discs(catalog: Catalog, render: Render) -> DataFrame:
    """Return the listing rows with each CD's stored discs, rendered by :func:`render_discs`."""
    child_tables = (
        views.to_common_names(catalog[table], table) for table in (TRACK, DISC)
    )
    stored_discs_sql = "flatten(transform(discs, disc -> array_repeat(disc, int(disc.disc_rows)))) AS discs"
    discs = render_discs(views.union_all(*child_tables), render).selectExpr(
        "asin", stored_discs_sql
    )
    discs_with_count = discs.selectExpr("*", "bigint(size(discs)) AS disccnt")
    listing = catalog.cd.withColumnsRenamed(views.LISTING_ALIASES).join(
        discs_with_count, "asin"
    )
    return listing.where("disccnt > 0").select(*LISTING_COLUMNS, "discs")


def details(catalog: Catalog) -> DataFrame:
    """Return each listed CD with nested ``discs``. A disc without tracks has an empty array."""
    discs_sql = "transform(discs, disc -> struct(disc.number, flatten(disc.fragments) AS tracks))"
    return get_listing_with_discs(catalog, lambda tracks: tracks).withColumn(
        "discs", F.expr(discs_sql)
    )


def flatten_details(records: DataFrame) -> DataFrame:
    """Flatten :func:`details` to one row per track or empty disc, numbered in array order."""
    entries_sql = """flatten(transform(discs, disc -> transform(
        if(size(disc.tracks) = 0, array(NULL), disc.tracks),
        track -> struct(disc.number AS disc_number, track.number, track.title))))"""
    return records.selectExpr(
        "*", f"posexplode({entries_sql}) AS (index, entry)"
    ).selectExpr(
        *LISTING_COLUMNS,
        "index + 1 AS entry_no",
        "entry.disc_number",
        "entry.number AS tracknum",
        "entry.title AS tracktitle",
    )


def _aggregate_by_cd(
    rows: DataFrame, fragments: Column, disc_row_count: Column
) -> DataFrame:
    """Aggregate by disc, then collect each CD's discs. Both aggregations share one shuffle."""
    by_disc = rows.repartition("asin").groupBy(*DISC_KEY)
    discs = by_disc.agg(disc_row_count.alias("disc_rows"), fragments.alias("fragments"))
    disc = F.expr("struct(disc_number AS number, disc_rows, fragments)")
    return discs.groupBy("asin").agg(F.sort_array(F.collect_list(disc)).alias("discs"))


def _validate_value_size(slice_fragments: DataFrame) -> None:
    size_sql = f"aggregate(fragment, 0L, (sum, t) -> sum + octet_length(t.title) + {TRACK_BYTES})"
    if isinstance(slice_fragments.schema["fragment"].dataType, StringType):
        size_sql = "octet_length(fragment)"
    cd_sizes = slice_fragments.groupBy("asin").agg(
        F.sum(F.expr(size_sql)).alias("bytes")
    )
    if cd := cd_sizes.where(F.col("bytes") > MAX_VALUE_BYTES).first():
        raise ValueError(
            f"CD {cd.asin!r} takes {cd.bytes} bytes, more than one value can hold."
        )
