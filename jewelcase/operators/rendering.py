"""Render rows as report text and feed XML using only string expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from jewelcase.catalog import Catalog
from jewelcase.functions.money import to_cents, to_price
from jewelcase.functions.text import format_without_exponent, xml_escape
from jewelcase.operators import lookups, nesting, views
from jewelcase.schema import TRACK

TRACK_HEADER = "TRACKNUM\tTRACKTITLE"
PREVIEW_RULE = "-" * 36
PREVIEW_ERROR = "Error invalid field in "


def tsv_header(columns: Iterable[str]) -> str:
    return "\t".join(column.upper() for column in columns)


def tsv_line(fields: Iterable[StructField]) -> Column:
    """Format a row as tab-separated values, with single-quoted strings and unquoted ``null``.

    Values are not escaped, so the output is suitable for display but not for loading.
    """
    return F.concat_ws(
        "\t", *(F.coalesce(_tsv_value(field), F.lit("null")) for field in fields)
    )


def render_detail_reports(catalog: Catalog, asins: lookups.Asins) -> DataFrame:
    """Return ``asin, row_count, report`` per requested CD. Unlisted CDs get only a header."""

    def render_tracks(tracks: Column) -> Column:
        lines = F.transform(
            tracks, lambda t: _concat_as_string("\n", t.number, "\t'", t.title, "'")
        )
        return F.array_join(lines, "")

    def render_disc(disc: Column) -> Column:
        header = _concat_as_string("DiscNum: ", disc.number, f"\n{TRACK_HEADER}")
        return F.concat_ws("", header, disc.fragments)

    asins = lookups.materialize_asins(catalog, asins)
    listing = nesting.get_listing_with_discs(
        lookups.filter_catalog(catalog, asins), render_tracks
    )
    records = lookups.distinct_asins(catalog, asins).join(listing, "asin", "left")
    is_listed = F.isnotnull("disccnt")
    report = F.concat_ws(
        "\n",
        F.lit(tsv_header(views.LISTING_COLUMNS)),
        F.when(
            is_listed, tsv_line(records.schema[name] for name in views.LISTING_COLUMNS)
        ),
        F.transform("discs", render_disc),
    )
    return records.select(
        "asin", is_listed.cast("int").alias("row_count"), report.alias("report")
    )


def with_previews(items: DataFrame) -> DataFrame:
    """Add a ``preview`` column that renders each item as labelled lines.

    Catalogue rules are not applied, so even the ASIN is shown untrimmed. The preview stops at the
    first missing or unparseable value, with an error line naming the field.
    """

    def build_line(name: str, *parts: Column | str) -> Column:
        return F.struct(
            F.lit(name).alias("name"), _concat_as_string(*parts).alias("text")
        )

    def build_disc_lines(disc: Column) -> Column:
        track_lines = F.transform(
            disc.tracks,
            lambda track: build_line(
                "Track", "\t\tTrack ", track.number, ": ", track.title
            ),
        )
        return F.array_prepend(
            track_lines, build_line("DiscNumber", "\tDiscNumber: ", disc.number)
        )

    fields = {
        "ASIN": F.col("asin_text"),
        "Artist": F.col("artist"),
        "Title": F.col("title"),
        "Label": F.col("label"),
        "LowNewPrice": to_price("new_cents", "decimal(30,2)"),
        "LowUsedPrice": to_price("used_cents", "decimal(30,2)"),
        "NumDiscs": F.col("declared_discs"),
    }
    header_lines = F.array(
        *(build_line(name, f"{name}: ", value) for name, value in fields.items())
    )
    lines = F.concat(header_lines, F.flatten(F.transform("discs", build_disc_lines)))
    preview_lines = F.expr(
        f"""if(first_bad = 0, lines.text, array_append(
            slice(lines.text, 1, first_bad - 1), '{PREVIEW_ERROR}' || lines[first_bad - 1].name))"""
    )
    first_invalid_pos = F.array_position(
        F.transform("lines.text", F.isnull), True
    ).cast("int")
    return (
        items.withColumn("lines", lines)
        .withColumn("first_bad", first_invalid_pos)
        .withColumn("preview", F.concat_ws("\n", F.lit(PREVIEW_RULE), preview_lines))
        .drop("lines", "first_bad")
    )


def items_as_xml(catalog: Catalog) -> DataFrame:
    """Serialize each CD that has tracks as a loadable feed item, returning ``asin, item_xml``."""

    def render_track(track: Column) -> Column:
        return _xml_element("Track", xml_escape(track.title), number=track.number)

    def render_tracks(tracks: Column) -> Column:
        return F.array_join(F.transform(tracks, render_track), "")

    def render_disc(disc: Column) -> Column:
        return _xml_element(
            "Disc", F.array_join(disc.fragments, ""), number=disc.number
        )

    def render_text_element(tag: str) -> Column:
        return _xml_element(tag, xml_escape(F.col(tag.lower())))

    item_xml = _xml_element(
        "Item",
        render_text_element("ASIN"),
        _xml_element(
            "ItemAttributes",
            render_text_element("Artist"),
            render_text_element("Title"),
            render_text_element("Label"),
            _xml_element("NumberOfDiscs", F.size("discs")),
        ),
        _xml_element(
            "OfferSummary",
            _xml_element(
                "LowestNewPrice", _xml_element("Amount", to_cents("low_new_price"))
            ),
            _xml_element(
                "LowestUsedPrice", _xml_element("Amount", to_cents("low_used_price"))
            ),
        ),
        _xml_element("Tracks", F.array_join(F.transform("discs", render_disc), "")),
    )
    discs = nesting.render_discs(
        views.to_common_names(catalog.track, TRACK), render_tracks
    )
    return catalog.cd.join(discs, "asin").select("asin", item_xml.alias("item_xml"))


def _xml_element(tag: str, *content: Column, number: Column | None = None) -> Column:
    attribute = () if number is None else (' Number="', number, '"')
    return _concat_as_string(f"<{tag}", *attribute, ">", *content, f"</{tag}>")


def _concat_as_string(*parts: Column | str) -> Column:
    """Concatenate string literals and columns of any type. Return null if any value is null."""
    return F.concat(
        *(F.lit(p) if isinstance(p, str) else p.try_cast("string") for p in parts)
    )


def _tsv_value(field: StructField) -> Column:
    value = F.col("`{}`".format(field.name.replace("`", "``")))
    if isinstance(field.dataType, StringType):
        return _concat_as_string("'", value, "'")
    if isinstance(field.dataType, FloatType | DoubleType):
        return format_without_exponent(value)
    # Unlike cast, try_cast never formats decimals in scientific notation, regardless of ANSI mode.
    return value.try_cast("string")
