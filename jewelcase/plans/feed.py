"""Inspect the XML feed without loading it. Positions are 1-based, in document order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.jobs import reports
from jewelcase.operators import items, reconcile, structure
from jewelcase.operators.items import POSITION_COLUMNS, TEXT_FIELDS
from jewelcase.plans.outputs import resolve_output_folder
from jewelcase.sources.tables import Tables

TRACK_POSITION = [*POSITION_COLUMNS, "disc_pos", "track_pos"]
TRACK_FIELDS = ("asin_text", "discs", "tracks")


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed file can be loaded, with its item counts and first delivery."""
    return items.audit_files(Tables(spark, data_dir)["feed_files"])


def feed_structure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the occurrence counts and maximum value length of each element or attribute path."""
    return structure.profile(Tables(spark, data_dir)["feed_files"])


def xml_scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item in the well-formed files, with its text fields and a ``has_tracks`` flag."""
    items_df = _read_items(
        spark, data_dir, "asin_text", "artist", "label", "title", "discs"
    )
    return items_df.select(*POSITION_COLUMNS, *TEXT_FIELDS, "has_tracks")


def filter_items_with_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disc and track counts for items eligible for loading (the first disc has a track)."""
    track_count_expr = (
        "aggregate(discs, 0, (count, disc) -> count + size(disc.tracks)) AS track_count"
    )
    eligible_df = _read_items(spark, data_dir, *TRACK_FIELDS).where("has_tracks")
    return eligible_df.selectExpr(
        *POSITION_COLUMNS, "asin", "kept_discs AS disc_count", track_count_expr
    )


def extract_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's ASIN, label and title, with error codes for missing or empty values."""
    fields = ["asin", "label", "title"]
    items_df = _read_items(spark, data_dir, "asin_text", "label", "title")
    return items_df.selectExpr(
        *POSITION_COLUMNS, *fields, *map(_missing_field_expr, fields)
    )


def extract_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's artist, and whether an ``Artist`` or ``Author`` element came first."""
    columns = ["artist", "artist_element", _missing_field_expr("artist")]
    return _read_items(spark, data_dir, "artist").selectExpr(
        *POSITION_COLUMNS, *columns
    )


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each item's amounts in cents into exact prices, with an error code on failure."""
    columns = ["low_new_price", "low_used_price", "new_error", "used_error"]
    return _read_items(spark, data_dir, "new_text", "used_text").select(
        *POSITION_COLUMNS, *columns
    )


def extract_declared_discs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's declared disc count with the discs it lists and those a load keeps."""
    return _read_items(spark, data_dir, "declared_text", "discs").selectExpr(
        *POSITION_COLUMNS,
        "declared_discs",
        "declared_error AS error_code",
        "listed_discs",
        "kept_discs",
        "declared_discs = kept_discs AS agrees",
    )


def unnest_discs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each item's discs, stopping at the first one without tracks."""
    return items.explode_discs(_read_items(spark, data_dir, *TRACK_FIELDS)).selectExpr(
        *POSITION_COLUMNS,
        "disc_pos",
        "asin",
        "disc_number",
        "disc_error AS error_code",
        "size(tracks) AS track_count",
    )


def unnest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the tracks of the discs returned by :func:`unnest_discs`.

    Each row has parsed disc and track numbers, the untrimmed title and an error code.
    """
    return _read_tracks(spark, data_dir).selectExpr(
        *TRACK_POSITION,
        "disc_number",
        "track_number",
        "title",
        "coalesce(title_error, track_error) AS error_code",
    )


def extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each track's disc and track numbers, with error codes for unparseable values."""
    columns = ["disc_number", "disc_error", "track_number", "track_error"]
    return _read_tracks(spark, data_dir).select(*TRACK_POSITION, *columns)


def extract_track_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each track's raw title, with an error code if it is empty."""
    return _read_tracks(spark, data_dir).select(*TRACK_POSITION, "title", "title_error")


def validate_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid items to a quarantine table and return one row per rule violation."""
    files_df = Tables(spark, data_dir)["feed_files"]
    quarantine_df = reports.quarantine_invalid_items(
        files_df, resolve_output_folder(spark, output)
    )
    return quarantine_df.select(
        *POSITION_COLUMNS, F.explode("errors").alias("error_code")
    )


def feed_asin_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ASINs with conflicting valid versions, where load order determines what is stored."""
    return reconcile.conflicts(
        items.get_valid_items(Tables(spark, data_dir)["feed_files"])
    )


def feed_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each stored CD against its latest valid feed item, including the track list."""
    tables = Tables(spark, data_dir)
    return reconcile.differences(
        tables.catalog(), items.get_valid_items(tables["feed_files"])
    )


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested CDs missing from the catalogue, and whether the feed could supply them."""
    tables = Tables(spark, data_dir)
    validated_df = items.with_errors(items.parse_feed_items(tables["feed_files"]))
    return reconcile.unmet_demand(tables["cd"], tables["lookup_requests"], validated_df)


def _read_items(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    files_df = Tables(spark, data_dir)["feed_files"]
    return items.parse_feed_items(files_df.select("file_id", "xml_text"), fields)


def _read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.explode_tracks(_read_items(spark, data_dir, *TRACK_FIELDS))


def _missing_field_expr(field: str) -> str:
    return f"if({field} IS NULL, 'missing_field', NULL) AS {field}_error"
