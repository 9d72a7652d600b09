"""Run each streaming job over all available input and return its current result.

With the same ``output``, a later call resumes the stream and reads only the files added since.
"""

from pyspark.sql import DataFrame, SparkSession

from jewelcase.operators import views
from jewelcase.plans.outputs import create_empty_store, create_seeded_store
from jewelcase.sources.tables import Tables
from jewelcase.streaming import catalog, monitors, prices
from jewelcase.streaming.batches import AVAILABLE_NOW

# Logs can be batched arbitrarily. Pending feed files share one batch so they load in id order.
LOG_FILES_PER_BATCH = 10_000


def stream_load_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed stream; return inserted CDs with feed positions and disc and track counts."""
    tables = Tables(spark, data_dir)
    store = create_seeded_store(tables, output)
    catalog.start_loading(
        store, tables.stream("feed_files"), AVAILABLE_NOW
    ).awaitTermination()
    return catalog.loaded_cds(store.latest())


def stream_price_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply changes, handling late and duplicate rows; return prices and change counts per CD."""
    tables = Tables(spark, data_dir)
    store = create_empty_store(spark, output)
    changes_df = tables.stream("price_changes", LOG_FILES_PER_BATCH)
    prices.start_repricing(
        store, tables["cd"], changes_df, AVAILABLE_NOW
    ).awaitTermination()
    return prices.current_prices(store.latest(), tables["cd"])


def stream_deletes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply deletes as they arrive and return the disc and track counts of each remaining CD."""
    tables = Tables(spark, data_dir)
    store = create_seeded_store(tables, output)
    requests_df = tables.stream("delete_requests", LOG_FILES_PER_BATCH)
    catalog.start_deleting(store, requests_df, AVAILABLE_NOW).awaitTermination()
    return views.with_disc_and_track_counts(store.latest().catalog()).select(
        "asin", "disc_count", "track_count"
    )


STREAM_DELETES_SQL = """
WITH gone AS (SELECT rtrim(asin, ' ') AS code, disc_number AS disc_no FROM delete_requests),
discs AS (SELECT cd_asin FROM disc ANTI JOIN gone ON code = cd_asin AND disc_no = number),
tracks AS (SELECT cd_asin FROM track ANTI JOIN gone ON code = cd_asin AND disc_no = disc_number)
SELECT asin, (SELECT count(*) FROM discs WHERE cd_asin = asin) AS disc_count,
       (SELECT count(*) FROM tracks WHERE cd_asin = asin) AS track_count
FROM cd ANTI JOIN gone ON code = asin AND disc_no IS NULL
"""


def stream_artist_price_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update per-artist price statistics as new CDs arrive in the feed."""
    tables = Tables(spark, data_dir)
    store = create_empty_store(spark, output)
    files_df = tables.stream("feed_files")
    monitors.start_artist_statistics(
        store, tables["cd"], files_df, AVAILABLE_NOW
    ).awaitTermination()
    return monitors.artist_statistics(store.latest(), tables["cd"])


def stream_price_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming price changes, distinct ASINs and invalid prices per day and label."""
    tables = Tables(spark, data_dir)
    store = create_empty_store(spark, output)
    changes_df = tables.stream("price_changes", LOG_FILES_PER_BATCH)
    monitors.start_price_activity(
        store, tables["cd"], changes_df, AVAILABLE_NOW
    ).awaitTermination()
    return monitors.price_activity(store.latest())


STREAM_PRICE_ACTIVITY_SQL = """
WITH asked AS (
    SELECT DISTINCT change_id, changed_at::DATE AS change_date, rtrim(asin, ' ') AS asin,
           CASE WHEN trunc(new_price * 100) BETWEEN 0 AND 999999
                THEN (trunc(new_price * 100) * 0.01)::DECIMAL(6, 2) END AS usable
    FROM price_changes)
SELECT change_date, label, count(*) AS change_count, count(DISTINCT asin) AS asin_count,
       count(*) - count(usable) AS bad_price_count,
       min(usable) AS min_price, max(usable) AS max_price
FROM asked LEFT JOIN cd USING (asin) GROUP BY ALL
"""


def stream_lookup_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming CD, disc and artist lookups and their catalogue hits per hour."""
    tables = Tables(spark, data_dir)
    store = create_empty_store(spark, output)
    requests_df = tables.stream("lookup_requests", LOG_FILES_PER_BATCH)
    query = monitors.start_lookup_hits(
        store, tables.catalog(), requests_df, AVAILABLE_NOW
    )
    query.awaitTermination()
    return monitors.lookup_hits(store.latest())


STREAM_LOOKUP_HITS_SQL = """
SELECT date_trunc('hour', requested_at) AS hour_start, request_type, count(*) AS request_count,
       count(*) FILTER (hit) AS hit_count
FROM (
    SELECT *, CASE request_type
        WHEN 'cd' THEN rtrim(asin, ' ') IN (SELECT cd_asin FROM cd JOIN disc ON cd_asin = cd.asin)
        WHEN 'disc' THEN EXISTS (
            SELECT 1 FROM track WHERE cd_asin = rtrim(r.asin, ' ') AND disc_number = r.disc_number)
        ELSE artist IN (SELECT artist FROM cd) END AS hit
    FROM (SELECT DISTINCT * FROM lookup_requests) r WHERE request_type IN ('cd', 'disc', 'artist'))
GROUP BY ALL
"""
