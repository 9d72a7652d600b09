"""Build feed XML for tests. All data, including the malformed documents, is synthetic."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jewelcase.schema import FEED_FILES_SCHEMA
from tests.support.frames import make_df

TWO_DISCS = (("1", (("1", "Ebb"), ("2", "It's Late"))), ("2", (("1", "Flood"),)))


def xml_element(tag: str, content: str | None, number: str | None = None) -> str:
    """Wrap raw XML in an element, or return an empty string if ``content`` is ``None``."""
    attribute = "" if number is None else f' Number="{number}"'
    return "" if content is None else f"<{tag}{attribute}>{content}</{tag}>"


def item(
    asin: str | None = "T000000001",
    artist: str | None = "Reed &amp; Wire",
    title: str | None = "Low Tide",
    label: str | None = "Harbour",
    new: str | None = "1000",
    used: str | None = "505",
    declared: str | None = "2",
    discs: Sequence = TWO_DISCS,
    before_artist: str = "",
    after: str = "",
) -> str:
    attributes = {
        "Artist": artist,
        "Title": title,
        "Label": label,
        "NumberOfDiscs": declared,
    }
    offers = {"LowestNewPrice": new, "LowestUsedPrice": used}
    children = {
        "ASIN": asin,
        "ItemAttributes": before_artist
        + "".join(xml_element(*pair) for pair in attributes.items()),
        "OfferSummary": "".join(
            xml_element(tag, xml_element("Amount", amount))
            for tag, amount in offers.items()
        ),
        "Tracks": "".join(
            xml_element(
                "Disc",
                "".join(xml_element("Track", text, number) for number, text in tracks),
                disc_number,
            )
            for disc_number, tracks in discs
        ),
    }
    return xml_element(
        "Item", "".join(xml_element(*pair) for pair in children.items()) + after
    )


def document(*items: str) -> str:
    return xml_element("ItemSearchResponse", xml_element("Items", "".join(items)))


def make_feed_df(spark: SparkSession, *documents: str | None) -> DataFrame:
    rows = [
        (i, f"{i}.xml", datetime(2024, 1, i), text)
        for i, text in enumerate(documents, 1)
    ]
    return make_df(spark, rows, FEED_FILES_SCHEMA)
