"""Jobs that write reports and exports without modifying the catalogue.

Each job writes to a folder that must not already exist and returns the underlying DataFrame. Text
reports include a row count; see :func:`~jewelcase.sources.text.read_report_row_count`. Pass the
catalogue of a single :class:`~jewelcase.sources.store.Snapshot` for consistent reads across tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.operators import (
    admission,
    items,
    lookups,
    nesting,
    rendering,
    statistics,
    views,
)
from jewelcase.operators.items import POSITION_COLUMNS
from jewelcase.operators.ordered import number_rows
from jewelcase.scratch import materialize
from jewelcase.session import run_concurrently
from jewelcase.sources.feed_folders import read_feed_folder, write_feed_folder
from jewelcase.sources.tables import write_table
from jewelcase.sources.text import write_lines, write_tsv


def write_listing(catalog: Catalog, folder: str) -> DataFrame:
    """Write the CD listing as TSV, sorted by artist and title."""
    listing = views.numbered_listing(catalog)
    write_tsv(listing.drop("row_no"), folder)
    return listing


def write_details(catalog: Catalog, asins: lookups.Asins, folder: str) -> DataFrame:
    """Write a text report of each requested CD with its discs and tracks, sorted by ASIN."""
    reports = materialize(rendering.render_detail_reports(catalog, asins))
    write_lines(reports.orderBy("asin").select("report"), folder)
    return reports


def write_nested_details(catalog: Catalog, folder: str) -> DataFrame:
    """Write one nested Parquet record per listed CD, for serving its detail page."""
    return write_table(nesting.details(catalog), folder)


def write_overall_prices(catalog: Catalog, folder: str) -> DataFrame:
    stats = materialize(statistics.overall_price_stats(catalog.cd))
    write_tsv(stats, folder)
    return stats


def write_artist_prices(
    catalog: Catalog, artists: str | DataFrame, folder: str
) -> DataFrame:
    stats = materialize(
        statistics.artist_price_stats(catalog.cd, artists).orderBy("artist")
    )
    write_tsv(stats, folder)
    return stats


def export_table(df: DataFrame, sort_cols: list[str], folder: str) -> DataFrame:
    """Export any DataFrame as TSV. Returns ``line_no, line``; the header is line 0."""
    numbered = number_rows(
        df.select(
            F.struct(*sort_cols).alias("key"),
            rendering.tsv_line(df.schema).alias("line"),
        ),
        ["key"],
        "line_no",
    ).drop("key")
    header = rendering.tsv_header(df.columns)
    write_lines(numbered.select("line"), folder, header)
    return df.sparkSession.sql("SELECT 0L AS line_no, ? AS line", [header]).union(
        numbered
    )


def export_feed(catalog: Catalog, folder: str) -> DataFrame:
    """Export CDs that have tracks as feed files that another installation can load."""
    exported = materialize(rendering.items_as_xml(catalog))
    write_feed_folder(exported, folder)
    return exported


def preview_feed(files: DataFrame, folder: str) -> DataFrame:
    """Write a text preview of the items to ``folder/items``, in feed order.

    Files that produced no items are listed in ``folder/unreadable_files``.
    """
    scanned = rendering.with_previews(items.scan(files))
    scanned = materialize(
        scanned.select(*POSITION_COLUMNS, "preview", *items.FILE_VALIDATION_COLUMNS)
    )
    previews = scanned.where("has_tracks").select(*POSITION_COLUMNS, "preview")
    unreadable = items.build_file_report(scanned).where("status <> 'ok'")
    writes = [
        partial(
            write_lines,
            previews.orderBy(*POSITION_COLUMNS).select("preview"),
            f"{folder}/items",
        ),
        partial(write_tsv, unreadable.orderBy("file_id"), f"{folder}/unreadable_files"),
    ]
    run_concurrently(files.sparkSession, writes)
    return previews


def preview_feed_folder(
    spark: SparkSession, feed_folder: str, folder: str, assume_utf8: bool = False
) -> DataFrame:
    """Preview the XML files under ``feed_folder`` without loading them."""
    return preview_feed(read_feed_folder(spark, feed_folder, assume_utf8), folder)


def quarantine_invalid_items(files: DataFrame, folder: str) -> DataFrame:
    """Write items that fail validation, with their ``errors``, for the supplier to correct."""
    invalid = items.with_errors(items.parse_feed_items(files)).where("size(errors) > 0")
    return write_table(
        invalid.select("file_name", *admission.LOAD_COLUMNS, "errors"), folder
    )


def audit_load(catalog: Catalog, files: DataFrame, folder: str) -> DataFrame:
    """Dry-run a feed load and write the outcome for each item."""
    validated = materialize(
        items.with_errors(items.parse_feed_items(files)).select(
            *POSITION_COLUMNS, "asin", *items.ITEM_VALIDATION_COLUMNS
        )
    )
    to_insert = admission.select_items_to_insert(
        validated, catalog.cd, POSITION_COLUMNS
    )
    return write_table(admission.get_load_outcomes(validated, to_insert), folder)
