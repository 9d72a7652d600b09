"""Parse, validate and flatten feed items.

These steps need no shuffle: each item holds its discs and tracks as arrays and is validated
independently.
"""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jewelcase.functions.money import MAX_CENTS, to_price
from jewelcase.functions.text import (
    clean_asin,
    number_error,
    parse_amount,
    parse_integer,
)
from jewelcase.operators.skew import lookup
from jewelcase.schema import ASIN_LENGTH, TEXT_LENGTH
from jewelcase.scratch import materialize
from jewelcase.sources.feed import split_into_items
from jewelcase.sources.feed_xml import ALL_FIELDS

POSITION_COLUMNS = ["file_id", "item_no"]
TEXT_FIELDS = ["asin", "artist", "label", "title"]
FILE_VALIDATION_COLUMNS = ["file_name", "file_fault", "has_tracks"]
ITEM_VALIDATION_COLUMNS = [
    "has_tracks",
    "listed_discs",
    "kept_discs",
    "errors",
    "valid",
]

# Prefilter to tracks that may fail a single-track rule, so each rule need not scan every track.
_SUSPECT_TRACKS = f"""filter(flatten(discs.tracks),
    track -> (track.number >= 1 AND length(track.title) <= {TEXT_LENGTH}) IS NOT TRUE)"""

# Maps each error code to the SQL predicate that detects it.
_ERROR_CONDITIONS = {
    "missing_field": """
        asin IS NULL OR artist IS NULL OR label IS NULL OR title IS NULL
        OR 'missing_field' IN (new_error, used_error)
        OR array_contains(concat(discs.error, suspects.error), 'missing_field')
        OR exists(suspects, track -> track.title IS NULL)""",
    "bad_number": """
        'bad_number' IN (new_error, used_error)
        OR array_contains(concat(discs.error, suspects.error), 'bad_number')""",
    "too_long": f"""
        length(asin) > {ASIN_LENGTH}
        OR greatest(length(artist), length(label), length(title)) > {TEXT_LENGTH}
        OR exists(suspects, track -> length(track.title) > {TEXT_LENGTH})""",
    "out_of_range": "'out_of_range' IN (new_error, used_error)",
    "check_prices": "least(low_new_price, low_used_price) < 0",
    "check_disc_number": "array_min(discs.number) < 1",
    "check_track_number": "array_min(suspects.number) < 1",
    "duplicate_disc": """
        size(array_compact(discs.number)) > size(array_distinct(array_compact(discs.number)))""",
    "duplicate_track": """
        exists(
            transform(
                filter(discs, disc -> size(disc.tracks) > size(array_distinct(disc.tracks.number))),
                disc -> array_compact(
                    transform(disc.tracks, track -> concat(track.number, ' ', track.title)))),
            keys -> size(keys) > size(array_distinct(keys)))""",
}


def scan(files: DataFrame, fields: Collection[str] = ALL_FIELDS) -> DataFrame:
    """Parse a feed into one typed row per item. A file without items gets a null ``item_no`` row.

    ``discs`` is truncated before the first disc without tracks, since loading ignores the rest.
    Each numeric field has an error column explaining why it is null. Text is not trimmed, except
    that ``asin`` is ``asin_text`` without trailing spaces. Raw fields not listed in ``fields`` are
    not parsed and appear as missing.
    """
    base_cols, derived_cols = _build_parse_projections()
    parsed = (
        split_into_items(files, fields).withColumns(base_cols).withColumns(derived_cols)
    )
    return parsed.drop("declared_text", "new_text", "used_text")


def filter_item_rows(scanned: DataFrame) -> DataFrame:
    return scanned.where("item_no IS NOT NULL")


def parse_feed_items(
    files: DataFrame, fields: Collection[str] = ALL_FIELDS
) -> DataFrame:
    """Return the typed items from a feed's well-formed files."""
    return filter_item_rows(scan(files, fields))


def trim_text_fields(items: DataFrame) -> DataFrame:
    """Trim whitespace from all text fields, converting blank values to null."""

    def trim_to_null(text: Column) -> Column:
        trimmed = F.trim(text, F.lit(" \t\r\n"))
        return F.when(trimmed != "", trimmed)

    def trim_disc(disc: Column) -> Column:
        tracks = F.transform(
            disc.tracks,
            lambda track: track.withField("title", trim_to_null(track.title)),
        )
        return disc.withField("tracks", tracks)

    trimmed_cols = {name: trim_to_null(F.col(name)) for name in TEXT_FIELDS}
    return items.withColumns({**trimmed_cols, "discs": F.transform("discs", trim_disc)})


def with_errors(items: DataFrame) -> DataFrame:
    """Add ``errors``, the codes of all failed validation rules, and a ``valid`` flag.

    Items without tracks skip validation: they have no errors but are marked invalid.
    """
    with_suspects = _with_pushdown_barrier(items).selectExpr(
        "*", f"{_SUSPECT_TRACKS} AS suspects"
    )
    checks_sql = ", ".join(
        f"if({condition}, '{code}', NULL)"
        for code, condition in _ERROR_CONDITIONS.items()
    )
    errors_sql = (
        f"if(has_tracks, array_compact(array({checks_sql})), array()) AS errors"
    )
    validated = _with_pushdown_barrier(
        with_suspects.selectExpr("* EXCEPT (suspects)", errors_sql)
    )
    return validated.selectExpr("*", "has_tracks AND size(errors) = 0 AS valid")


def get_valid_items(files: DataFrame) -> DataFrame:
    """Return the items that pass validation, without checking for ASIN conflicts."""
    return with_errors(parse_feed_items(files)).where("valid")


def explode_discs(items: DataFrame) -> DataFrame:
    """Return one row per retained disc, with a 1-based ``disc_pos`` within the item."""
    return items.select(
        *POSITION_COLUMNS, "asin", F.posexplode("discs").alias("index", "disc")
    ).selectExpr(
        *POSITION_COLUMNS,
        "index + 1 AS disc_pos",
        "asin",
        "disc.number AS disc_number",
        "disc.error AS disc_error",
        "disc.tracks",
    )


def explode_tracks(items: DataFrame) -> DataFrame:
    """Return one row per track of a retained disc, with a 1-based ``track_pos`` within the disc."""
    discs = explode_discs(items)
    return discs.select("*", F.posexplode("tracks").alias("index", "track")).selectExpr(
        *discs.drop("tracks").columns,
        "index + 1 AS track_pos",
        "track.number AS track_number",
        "track.error AS track_error",
        "track.title",
        "if(track.title IS NULL, 'missing_field', NULL) AS title_error",
    )


def build_file_report(scanned: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each file's load status, item count and count of items with tracks."""
    counts = scanned.groupBy(
        "file_id", "file_name", "file_fault", *passthrough_cols
    ).agg(
        F.count("item_no").cast("int").alias("item_count"),
        F.count_if("has_tracks").cast("int").alias("eligible_count"),
    )
    status_sql = (
        "coalesce(file_fault, if(eligible_count = 0, 'no_items', 'ok')) AS status"
    )
    return counts.selectExpr(
        "file_id",
        "file_name",
        status_sql,
        "item_count",
        "eligible_count",
        *passthrough_cols,
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return the file report with ``first_file_id``, the earliest file with identical content.

    Duplicates are detected by SHA-256 digest to avoid shuffling file contents.
    """
    hashed_files = files.withColumn("digest", F.sha2("xml_text", 256))
    report = materialize(build_file_report(scan(hashed_files, ["discs"]), "digest"))
    first_file_ids = report.groupBy("digest").agg(
        F.min("file_id").alias("first_file_id")
    )
    return (
        lookup(report, first_file_ids, ["digest"], "left")
        .withColumn("first_file_id", F.coalesce("first_file_id", "file_id"))
        .drop("digest")
    )


@cache
def _build_parse_projections() -> tuple[dict[str, Column], dict[str, Column]]:
    """Build both projections for :func:`scan`. Cached because this takes hundreds of JVM calls."""
    empty_disc_flags = F.transform("discs", lambda disc: F.size(disc.tracks) == 0)
    base_cols = {
        "asin": F.nullif(clean_asin("asin_text"), F.lit("")),
        "declared_discs": parse_integer(F.col("declared_text")),
        "new_cents": parse_amount(F.col("new_text")),
        "used_cents": parse_amount(F.col("used_text")),
        "listed_discs": F.array_size("discs"),
        "kept_discs": F.array_position(
            F.array_append(empty_disc_flags, True), True
        ).cast("int")
        - 1,
    }
    derived_cols = {
        "has_tracks": F.col("kept_discs") > 0,
        "discs": F.transform(F.slice("discs", 1, F.col("kept_discs")), _parse_disc),
        "declared_error": number_error(F.col("declared_text"), F.col("declared_discs")),
        "low_new_price": to_price("new_cents"),
        "low_used_price": to_price("used_cents"),
        "new_error": _price_error(F.col("new_text"), F.col("new_cents")),
        "used_error": _price_error(F.col("used_text"), F.col("used_cents")),
    }
    return base_cols, derived_cols


def _parse_disc(disc: Column) -> Column:
    tracks = F.transform(
        disc.tracks,
        lambda track: F.struct(*_parse_number(track), track.title.alias("title")),
    )
    return F.struct(*_parse_number(disc), tracks.alias("tracks"))


def _parse_number(element: Column) -> tuple[Column, Column]:
    number = parse_integer(element.number)
    return number.alias("number"), number_error(element.number, number).alias("error")


def _price_error(text: Column, cents: Column) -> Column:
    return F.coalesce(
        number_error(text, cents), F.when(F.abs(cents) > MAX_CENTS, "out_of_range")
    )


def _with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining each column's expression at every
    reference, which would parse all tracks once per rule. It cannot push through a generator.
    """
    return df.selectExpr("inline(array(struct(*)))")
