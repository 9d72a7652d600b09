"""Reconstruct the catalogue's history from the price change and delete logs.

The stored tables are treated as the state before all logged events. Events are applied by event
time, however late they arrived.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.functions.money import rescale_used_price, to_cents, to_price
from jewelcase.functions.text import clean_asin
from jewelcase.operators import deletes, ordered, repricing, statistics, views
from jewelcase.operators.repricing import ORDER, PRICES
from jewelcase.operators.skew import broadcast_if_small, lookup, split_hot_groups
from jewelcase.schema import DISC
from jewelcase.scratch import materialize

# Days are numbered from 1 up to 2^DAY_BITS, which covers the full timestamp range.
DAY_BITS = 28
# Spark buffers a window partition of about this many rows without allocating a second sorter.
MAX_SHORT_LOG_ROWS = 4000


def filter_as_of(log: DataFrame, time_column: str, as_of: datetime) -> DataFrame:
    """Return the events at or before ``as_of``. A naive datetime is read as UTC, like the logs."""
    if as_of.tzinfo:
        as_of = as_of.astimezone(UTC).replace(tzinfo=None)
    return log.where(
        F.col(time_column) <= F.lit(as_of.isoformat()).cast("timestamp_ntz")
    )


def build_price_versions(cd: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each CD's versioned price history (SCD Type 2). Version 0 holds the stored prices."""
    applied_changes = materialize(repricing.applied(repricing.ledger(cd, changes)))
    versions = ordered.with_window_measures(
        views.union_all(applied_changes, cd.select("asin", *PRICES)),
        ["asin"],
        ORDER,
        row_no=ordered.row_number(),
        valid_to=ordered.next_value("changed_at"),
    )
    return versions.selectExpr(
        "asin",
        "row_no - 1 AS version_no",
        "change_id",
        "changed_at AS valid_from",
        "valid_to",
        *PRICES,
    )


def join_prices_as_of(
    catalog: Catalog,
    requests: DataFrame,
    changes: DataFrame,
    delete_requests: DataFrame,
) -> DataFrame:
    """Return the prices and disc count as of each lookup request, if the CD was listed then.

    This as-of join unions requests and events into one timeline per CD and forward-fills the state,
    so the cost per CD is the sum of its requests and changes rather than their product.
    """
    applied_changes = materialize(
        repricing.applied(repricing.ledger(catalog.cd, changes))
    )
    delete_targets = deletes.first_requests(delete_requests)
    discs = views.to_common_names(catalog.disc, DISC)
    prices = f"struct({', '.join(PRICES)}) AS prices"
    events = views.union_all(
        views.cd_with_disccnt(catalog).selectExpr("asin", prices, "disccnt AS discs"),
        applied_changes.selectExpr("asin", prices, "changed_at AS time", "change_id"),
        # Deleting a CD cascades to its discs, and a CD without discs is reported as not found.
        delete_targets.mark(discs)
        .selectExpr("asin", "least(by_cd, by_disc).requested_at AS time", "-1 AS discs")
        .dropna(),
        requests.select("request_id", clean_asin().alias("asin"), "requested_at")
        .withColumnRenamed("requested_at", "time")
        .distinct(),
    )
    # Nulls sort first: stored rows have no time, and events precede lookups at the same timestamp.
    timeline = ordered.with_window_measures(
        materialize(events.fillna(0, ["discs"])),
        ["asin"],
        ["time", "request_id", "change_id"],
        seen=ordered.last_non_null("prices"),
        discs_left=ordered.running_sum("discs"),
    )
    return timeline.where("request_id IS NOT NULL").selectExpr(
        "request_id",
        "asin",
        "discs_left > 0 AS found",
        "if(found, seen.low_new_price, NULL) AS newprice",
        "if(found, seen.low_used_price, NULL) AS usedprice",
        "if(found, discs_left, NULL) AS disccnt",
    )


def compute_daily_price_stats(cd: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute end-of-day price statistics over all CDs for each date that has a change.

    To avoid one row per CD and day, each price is counted once for its validity interval. The
    intervals are aggregated and split into aligned blocks of 2^n days, and each date then joins to
    the one block of each size that contains it.
    """
    closing_prices = repricing.closing_prices(
        repricing.ledger(cd, changes),
        _day_number(F.to_date("changed_at")).alias("first_day"),
    )
    stored = cd.selectExpr("asin", *PRICES, "1 AS first_day", "0 AS applied_changes")
    # A CD has at most one row per day here.
    day_window = Window.partitionBy("asin").orderBy("first_day")
    intervals = materialize(
        views.union_all(stored, closing_prices)
        .withColumn(
            "end_day", F.lead("first_day", default=1 << DAY_BITS).over(day_window)
        )
        .groupBy("first_day", "end_day")
        .agg(
            F.sum("applied_changes").alias("applied_changes"),
            *statistics.price_total_exprs(),
        )
    )
    merge_exprs = [
        merge(name).alias(name)
        for name, merge in statistics.PRICE_MERGE_FUNCTIONS.items()
    ]
    blocks = (
        _split_into_dyadic_intervals(intervals)
        .groupBy("level", "block")
        .agg(*merge_exprs)
    )

    dates = changes.select(F.to_date("changed_at").alias("price_date")).distinct()
    daily_totals = (
        dates.select(
            "price_date",
            _day_number("price_date").alias("first_day"),
            _explode_levels(),
        )
        .withColumn("block", F.expr("shiftright(first_day, level)"))
        .join(blocks, ["level", "block"], "left")
        .groupBy("price_date", "first_day")
        .agg(*merge_exprs)
    )
    change_counts = intervals.groupBy("first_day").agg(
        F.sum("applied_changes").alias("applied_changes")
    )
    return (
        daily_totals.join(change_counts, "first_day", "left")
        .fillna(0, ["applied_changes"])
        .select("price_date", "applied_changes", *statistics.price_stat_exprs())
    )


def compute_used_price_drift(cd: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute how much of each repriced CD's used price was lost by truncating at every change."""
    final = repricing.closing_prices(repricing.ledger(cd, changes)).withColumnsRenamed(
        {"low_new_price": "final_new", "low_used_price": "final_used"}
    )
    direct_cents = rescale_used_price(*map(to_cents, ("final_new", *PRICES)))
    return final.join(cd, "asin").select(
        "asin",
        "applied_changes",
        "final_new",
        "final_used",
        to_price(direct_cents, "decimal(14,2)").alias("direct_used"),
        to_price(direct_cents - to_cents("final_used"), "decimal(14,2)").alias("drift"),
        (F.col("final_new") == 0).alias("frozen"),
    )


def find_price_outliers(changes: DataFrame, factor: float) -> DataFrame:
    """Return the changes priced above ``factor`` times, or below 1 / ``factor`` times, the median.

    The median is the exact lower median of all prices requested for the ASIN. Each change is
    shuffled once: by ASIN if its CD has few changes, and otherwise only for deduplication.
    """
    prices = changes.where("asin IS NOT NULL AND new_price >= 0").select(
        "change_id", clean_asin().alias("asin"), to_cents("new_price").alias("cents")
    )
    split = split_hot_groups(prices, ["asin"], at_most=MAX_SHORT_LOG_ROWS)
    with_median = _with_median_by_sort(split.ordinary)
    if split.hot is not None:
        with_median = with_median.unionByName(_with_median_by_histogram(split.hot))
    cents, median = F.col("cents"), F.col("usual")
    direction = F.when(cents > median * factor, "high").when(
        cents * factor < median, "low"
    )
    return (
        with_median.select(
            "change_id",
            "asin",
            to_price(cents, "decimal(12,2)").alias("price"),
            to_price(median, "decimal(12,2)").alias("usual_price"),
            direction.alias("direction"),
        )
        .dropna(subset="direction")
        .distinct()
    )


def _with_median_by_sort(prices: DataFrame) -> DataFrame:
    """Add each CD's median as ``usual``, using a single sort. Duplicate changes share a rank."""
    asin_window = Window.partitionBy("asin")
    rank_window = asin_window.orderBy("cents", "change_id")
    return (
        prices.withColumn("place", F.dense_rank().over(rank_window))
        .withColumn("places", F.max("place").over(asin_window))
        .withColumn(
            "usual",
            F.expr("max(if(place = (places + 1) div 2, cents, NULL))").over(
                asin_window
            ),
        )
        .drop("place", "places")
    )


def _with_median_by_histogram(prices: DataFrame) -> DataFrame:
    """Add each CD's median as ``usual``, without shuffling its changes into one partition.

    The median is computed from counts per distinct price, so a hot ASIN that repeats one price adds
    a single histogram row.
    """
    prices = materialize(prices.distinct())
    histogram = materialize(
        prices.groupBy("asin", "cents").agg(F.count("*").alias("times"))
    )
    ranked = ordered.with_window_measures(
        histogram, ["asin"], ["cents"], rank=ordered.running_sum("times")
    )
    median_ranks = histogram.groupBy("asin").agg(
        F.expr("(sum(times) + 1) div 2 AS middle")
    )
    medians = materialize(
        lookup(ranked, median_ranks, ["asin"])
        .where("middle > rank - times AND middle <= rank")
        .selectExpr("asin", "cents AS usual")
    )
    return lookup(prices, broadcast_if_small(medians, F.octet_length("asin")), ["asin"])


def _day_number(date: Column | str) -> Column:
    return F.unix_date(date) + (1 << DAY_BITS - 1)


def _explode_levels() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(DAY_BITS - 1))).alias("level")


def _split_into_dyadic_intervals(intervals: DataFrame) -> DataFrame:
    """Split each interval ``[first_day, end_day)`` into disjoint blocks, at most two per size."""
    block_ranges = intervals.select("*", _explode_levels()).selectExpr(
        "*",
        "shiftright(first_day - 1, level) + 1 AS low",
        "shiftright(end_day, level) AS high",
    )
    # Blocks whose sibling also lies within the interval are handled at the next level.
    unpaired = "array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL))"
    exploded = block_ranges.where("low < high").selectExpr(
        "*", f"explode({unpaired}) AS block"
    )
    return exploded.dropna(subset="block")
