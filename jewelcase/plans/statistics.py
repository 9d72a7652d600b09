"""Exact and approximate statistics for the stored catalogue and its traffic."""

from pyspark.sql import DataFrame, SparkSession

from jewelcase.jobs import reports
from jewelcase.operators import lookups, sketches, statistics
from jewelcase.plans.outputs import resolve_output_folder
from jewelcase.sources.tables import Tables

PRICE_FIGURES_SQL = """
((sum((low_new_price * 100)::BIGINT) // count(*))::BIGINT * 0.01)::DECIMAL(6, 2) AS avg_new,
((sum((low_used_price * 100)::BIGINT) // count(*))::BIGINT * 0.01)::DECIMAL(6, 2) AS avg_used,
min(low_new_price) AS min_new, min(low_used_price) AS min_used,
max(low_new_price) AS max_new, max(low_used_price) AS max_used
"""


def price_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the average, min and max new and used prices of all CDs and write a text report."""
    catalog = Tables(spark, data_dir).catalog()
    return reports.write_overall_prices(catalog, resolve_output_folder(spark, output))


PRICE_STATS_SQL = f"SELECT {PRICE_FIGURES_SQL} FROM cd"


def price_stats_artist(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the average, min and max prices per requested artist and write a text report."""
    tables = Tables(spark, data_dir)
    requests_df = lookups.filter_by_request_type(tables["lookup_requests"], "artist")
    return reports.write_artist_prices(
        tables.catalog(), requests_df, resolve_output_folder(spark, output)
    )


PRICE_STATS_ARTIST_SQL = f"""
SELECT artist, {PRICE_FIGURES_SQL}
FROM (SELECT DISTINCT artist FROM lookup_requests WHERE request_type = 'artist' AND artist NOT NULL)
LEFT JOIN cd USING (artist) GROUP BY artist
"""


def price_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CD, disc and track counts and price statistics, cubed by label and artist."""
    return statistics.label_artist_cube(Tables(spark, data_dir).catalog())


PRICE_STATS_ROLLUP_SQL = f"""
SELECT ['label_artist', 'label', 'artist', 'all'][grouping(label, artist) + 1] AS scope,
       label, artist, count(*) AS cd_count,
       sum((SELECT count(*) FROM disc WHERE cd_asin = asin))::BIGINT AS disc_count,
       sum((SELECT count(*) FROM track WHERE cd_asin = asin))::BIGINT AS track_count,
       {PRICE_FIGURES_SQL}
FROM cd GROUP BY CUBE (label, artist) HAVING count(*) > 0
"""


def top_used_bargains(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` listed CDs per label, ranked by the saving from buying used."""
    return statistics.rank_used_bargains(Tables(spark, data_dir).catalog(), top_n)


TOP_USED_BARGAINS_SQL = """
SELECT label, row_number() OVER (PARTITION BY label ORDER BY saving DESC, asin)::INT AS rank_no,
       asin, artist, title, saving
FROM (SELECT *, (low_new_price - low_used_price)::DECIMAL(7, 2) AS saving FROM cd)
WHERE saving > 0 AND asin IN (SELECT cd_asin FROM disc)
QUALIFY rank_no <= 10
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of new and used prices, per label and overall."""
    return sketches.price_quantiles(Tables(spark, data_dir)["cd"])


def approx_label_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of artists and track titles, per label and overall."""
    return sketches.label_distinct_counts(Tables(spark, data_dir).catalog())


def approx_hot_cds(
    spark: SparkSession, data_dir: str, min_support: float = 0.001
) -> DataFrame:
    """Find CDs whose share of price change rows, counting duplicates, reaches ``min_support``."""
    return sketches.frequent_asins(
        Tables(spark, data_dir)["price_changes"], min_support
    )


APPROX_HOT_CDS_SQL = """
SELECT rtrim(asin, ' ') AS asin, count(*) AS row_estimate FROM price_changes WHERE asin IS NOT NULL
GROUP BY 1 HAVING 1000 * count(*) >= (SELECT count(asin) FROM price_changes)
"""
