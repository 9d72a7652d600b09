"""Select the feed items to insert into the catalogue, and flatten them into table rows.

Items affect each other only when they share an ASIN. Validating each independently, keeping the
first valid item per ASIN and excluding stored ASINs is therefore equivalent to inserting them one
transaction at a time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.operators.items import POSITION_COLUMNS, explode_discs, explode_tracks
from jewelcase.schema import CD

LOAD_COLUMNS = [*POSITION_COLUMNS, *CD.columns, "discs"]


def first_per_asin(items: DataFrame, columns: list[str] = LOAD_COLUMNS) -> DataFrame:
    """Return the first item for each ASIN in load order."""
    return _deduplicate_by_asin(items, columns, F.min_by, POSITION_COLUMNS)


def latest_per_asin(items: DataFrame, columns: list[str] = LOAD_COLUMNS) -> DataFrame:
    """Return the most recently fetched item for each ASIN. Ties go to the last in load order."""
    return _deduplicate_by_asin(
        items, columns, F.max_by, ["fetched_at", *POSITION_COLUMNS]
    )


def select_items_to_insert(
    validated: DataFrame, stored: DataFrame, columns: list[str] = LOAD_COLUMNS
) -> DataFrame:
    """Return the first valid item for each ASIN that is not already in ``stored``."""
    return first_per_asin(validated.where("valid"), columns).join(
        stored, "asin", "left_anti"
    )


def get_load_outcomes(validated: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return each item's status (loaded, rejected or skipped), reason and dropped disc count."""
    loaded = inserted.select(*POSITION_COLUMNS, F.lit(True).alias("loaded"))
    return validated.join(loaded, POSITION_COLUMNS, "left").selectExpr(
        *POSITION_COLUMNS,
        "asin",
        "if(loaded, 'loaded', if(has_tracks, 'rejected', 'skipped')) AS status",
        """CASE WHEN NOT has_tracks THEN 'no_tracks'
                WHEN NOT valid THEN 'invalid'
                WHEN loaded IS NULL THEN 'duplicate_asin' END AS reason""",
        "listed_discs - kept_discs AS dropped_discs",
        "errors",
    )


def flatten_to_catalog(items: DataFrame) -> Catalog:
    """Flatten valid items into CD, disc and track rows."""
    return Catalog(
        cd=items.select(*CD.columns),
        disc=explode_discs(items).selectExpr(
            "asin AS cd_asin", "disc_number AS number"
        ),
        track=explode_tracks(items).selectExpr(
            "asin AS cd_asin", "disc_number", "title", "track_number AS number"
        ),
    )


def _deduplicate_by_asin(
    items: DataFrame,
    columns: list[str],
    agg_func: Callable[..., Column],
    order_by: list[str],
) -> DataFrame:
    """Keep one item per ASIN. Unlike a window, an aggregate shuffles a hot key once per task."""
    item = F.struct(*(column for column in columns if column != "asin"))
    deduplicated = items.groupBy("asin").agg(
        agg_func(item, F.struct(*order_by)).alias("item")
    )
    return deduplicated.select("asin", "item.*")
