"""Apply the price change log and analyse price history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.functions import money
from jewelcase.jobs import cycles, maintenance
from jewelcase.operators import history, lookups, repricing, views
from jewelcase.plans.outputs import create_empty_store, create_seeded_store
from jewelcase.sources.tables import Tables


def narrow_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate requested prices to the catalogue's type, flagging precision loss and overflow."""
    changes_df = (
        Tables(spark, data_dir)["price_changes"]
        .select("change_id", "new_price")
        .distinct()
    )
    return changes_df.select(
        "change_id",
        money.to_price(money.to_cents("new_price")).alias("price"),
        money.narrowing_status(F.col("new_price")).alias("status"),
    )


NARROW_DECIMAL_SQL = """
SELECT DISTINCT change_id, try_cast(trunc(new_price * 100) * 0.01 AS DECIMAL(6, 2)) AS price,
       CASE WHEN new_price IS NULL THEN 'missing' WHEN price IS NULL THEN 'out_of_range'
            WHEN price <> new_price THEN 'truncated' ELSE 'exact' END AS status
FROM price_changes
"""


def update_new_price(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply price changes in order, rescaling used prices; return the published ``cd`` table."""
    tables = Tables(spark, data_dir)
    return maintenance.update_prices(
        create_seeded_store(tables, output), tables["price_changes"]
    )["cd"]


UPDATE_NEW_PRICE_SQL = """
WITH asked AS (
    SELECT rtrim(asin, ' ') AS asin,
           list([trunc(new_price * 100)::BIGINT, 0] ORDER BY changed_at, change_id) AS steps
    FROM (SELECT DISTINCT * FROM price_changes)
    WHERE trunc(new_price * 100) BETWEEN 0 AND 999999 GROUP BY 1),
replayed AS (
    SELECT cd.*, list_reduce(
        [[(low_new_price * 100)::BIGINT, (low_used_price * 100)::BIGINT]] || ifnull(steps, []),
        lambda now, step: if(now[1] > 0 AND now[2] * step[1] // greatest(now[1], 1) <= 999999,
                             [step[1], now[2] * step[1] // greatest(now[1], 1)], now)) AS cents
    FROM cd LEFT JOIN asked USING (asin))
SELECT asin, artist, label, title, (cents[2] * 0.01)::DECIMAL(6, 2) AS low_used_price,
       (cents[1] * 0.01)::DECIMAL(6, 2) AS low_new_price
FROM replayed
"""


def rescale_used_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each price change is applied or rejected, with the prices before and after."""
    tables = Tables(spark, data_dir)
    return repricing.ledger(tables["cd"], tables["price_changes"]).drop(
        "changed_at", "new_price"
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CD's new and used price versions with their validity intervals (SCD Type 2)."""
    tables = Tables(spark, data_dir)
    return history.build_price_versions(tables["cd"], tables["price_changes"])


def catalog_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = datetime(2024, 2, 15),
) -> DataFrame:
    """Run a point-in-time recovery and return each CD's prices, disc count and track count."""
    tables = Tables(spark, data_dir)
    change_logs = tables["price_changes"], tables["delete_requests"]
    snapshot = cycles.recover(
        create_empty_store(spark, output), tables.catalog(), *change_logs, as_of
    )
    counts_df = views.with_disc_and_track_counts(snapshot.catalog())
    return counts_df.select("asin", *repricing.PRICES, "disc_count", "track_count")


def lookup_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices as of each logged CD lookup, reflecting earlier changes and deletes."""
    tables = Tables(spark, data_dir)
    requests_df = lookups.filter_by_request_type(tables["lookup_requests"], "cd")
    change_logs = tables["price_changes"], tables["delete_requests"]
    return history.join_prices_as_of(tables.catalog(), requests_df, *change_logs)


def daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day catalogue price statistics for each day with price change requests."""
    tables = Tables(spark, data_dir)
    return history.compute_daily_price_stats(tables["cd"], tables["price_changes"])


def used_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure used price drift caused by repeated rescaling and flag CDs stuck at zero."""
    tables = Tables(spark, data_dir)
    return history.compute_used_price_drift(tables["cd"], tables["price_changes"])


def price_change_outliers(
    spark: SparkSession, data_dir: str, factor: float = 10
) -> DataFrame:
    """Find requested prices far from their CD's median, such as cents sent as whole units."""
    return history.find_price_outliers(Tables(spark, data_dir)["price_changes"], factor)


PRICE_CHANGE_OUTLIERS_SQL = """
WITH asked AS (
    SELECT DISTINCT change_id, rtrim(asin, ' ') AS asin,
           (trunc(new_price * 100) * 0.01)::DECIMAL(12, 2) AS price
    FROM price_changes WHERE asin IS NOT NULL AND new_price >= 0),
usual AS (
    SELECT asin, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM asked GROUP BY asin)
SELECT change_id, asin, price, usual_price, if(price > usual_price, 'high', 'low') AS direction
FROM asked JOIN usual USING (asin) WHERE price > 10 * usual_price OR 10 * price < usual_price
"""
