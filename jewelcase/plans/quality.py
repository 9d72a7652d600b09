"""Detect or estimate missing, duplicate and incorrect data that constraints do not catch."""

from pyspark.sql import DataFrame, SparkSession

from jewelcase.models import release_matching, swapped_fields, used_price
from jewelcase.operators import items, quality, similarity
from jewelcase.sources.tables import Tables


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CDs with missing discs, missing tracks or duplicate track numbers."""
    return quality.find_gaps(Tables(spark, data_dir).catalog())


CATALOG_GAPS_SQL = """
SELECT asin, 'no_discs' AS finding, NULL::INT AS disc_number, NULL::INT AS from_number,
       NULL::INT AS to_number
FROM cd ANTI JOIN disc ON cd_asin = asin
UNION ALL
SELECT cd_asin, 'no_tracks', number, NULL, NULL
FROM disc d ANTI JOIN track t ON t.cd_asin = d.cd_asin AND t.disc_number = d.number
UNION ALL
SELECT cd_asin, 'missing_discs', NULL,
       lag(number, 1, 0) OVER (PARTITION BY cd_asin ORDER BY number) + 1 AS run_start, number - 1
FROM disc QUALIFY run_start < number
UNION ALL
SELECT cd_asin, 'missing_tracks', disc_number,
       lag(number, 1, 0) OVER (PARTITION BY cd_asin, disc_number ORDER BY number) + 1 AS run_start,
       number - 1
FROM (SELECT DISTINCT cd_asin, disc_number, number FROM track) QUALIFY run_start < number
UNION ALL
SELECT cd_asin, 'shared_number', disc_number, number, number
FROM track GROUP BY cd_asin, disc_number, number HAVING count(*) > 1
"""


def duplicate_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ASINs that share an artist and track list, and the cheapest ASIN in each group."""
    return quality.find_duplicate_releases(Tables(spark, data_dir).catalog())


DUPLICATE_RELEASES_SQL = """
WITH contents AS (
    SELECT cd_asin AS asin,
           list_sort(list(DISTINCT concat_ws(' ', disc_number, number, lower(trim(title, ' ')))))
               AS tracks
    FROM track GROUP BY 1)
SELECT asin, min(asin) OVER release AS release_asin, count(*) OVER release AS editions,
       first(asin) OVER (release ORDER BY low_new_price, asin) AS cheapest_asin
FROM cd JOIN contents USING (asin)
WINDOW release AS (PARTITION BY lower(trim(artist, ' ')), tracks) QUALIFY editions > 1
"""


def release_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CDs connected by shared discs, such as reissues, double packs and box sets."""
    return quality.find_release_families(Tables(spark, data_dir).catalog())


def artist_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each artist name variant to a canonical spelling, the one with the most CDs."""
    return quality.cluster_artists(Tables(spark, data_dir)["cd"])


def similar_releases(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Match each CD to a near-duplicate by track list, such as a reissue with bonus tracks."""
    return similarity.find_similar_releases(Tables(spark, data_dir)["track"], threshold)


def used_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction of each CD's used price."""
    return used_price.cross_validate(Tables(spark, data_dir)["cd"])


def estimate_missing_used_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing used prices of feed items with a model trained on the stored catalogue."""
    tables = Tables(spark, data_dir)
    return used_price.impute_used_prices(
        tables["cd"], items.parse_feed_items(tables["feed_files"])
    )


def detect_swapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the feed and predict each stored CD's probability of a swapped label and title."""
    tables = Tables(spark, data_dir)
    return swapped_fields.flag_swapped(
        tables["cd"], items.parse_feed_items(tables["feed_files"])
    )


def match_staged_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged CDs that are already stored under another ASIN, each with its best match."""
    tables = Tables(spark, data_dir)
    return release_matching.match_releases(tables.staged(), tables.catalog())
