"""Streaming queries that incrementally maintain aggregate tables.

Each micro-batch is pre-aggregated before it is joined to the catalogue, so the events for a hot key
such as a best seller collapse to one row. Only files containing an affected aggregate are rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jewelcase.catalog import Catalog
from jewelcase.functions.money import is_valid_price, to_cents, to_price
from jewelcase.functions.text import clean_asin
from jewelcase.operators import admission, items, lookups, statistics
from jewelcase.operators.skew import lookup, filter_by_keys
from jewelcase.operators.views import union_all
from jewelcase.schema import PRICE_TYPE
from jewelcase.scratch import materialize
from jewelcase.sources.store import Snapshot, Store
from jewelcase.streaming.batches import (
    EVERY_MINUTE,
    Trigger,
    merge_totals,
    not_before,
    publish_batches,
    publish_deduplicated_batches,
)

PRICE_ACTIVITY_SCHEMA = (
    "change_date date, label string, change_count bigint, asin_count bigint, "
    f"bad_price_count bigint, min_price {PRICE_TYPE}, max_price {PRICE_TYPE}"
)
LOOKUP_HITS_SCHEMA = "hour_start timestamp_ntz, request_type string, request_count bigint, hit_count bigint"

_ACTIVITY_MERGE_FUNCTIONS = {
    "change_count": F.sum,
    "asin_count": F.sum,
    "bad_price_count": F.sum,
    "min_price": F.min,
    "max_price": F.max,
}
_HIT_MERGE_FUNCTIONS = {"request_count": F.sum, "hit_count": F.sum}


def start_artist_statistics(
    store: Store, cd: DataFrame, files: DataFrame, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain price totals per artist over ``cd`` and the CDs that loading ``files`` would add."""
    return publish_batches(
        files, store, "artist_statistics", partial(_update_artist_totals, cd), trigger
    )


def artist_statistics(snapshot: Snapshot, cd: DataFrame) -> DataFrame:
    """Return the CD count and price statistics per artist, using ``cd`` before the first batch."""
    totals_df = (
        snapshot["artist_totals"] if "artist_totals" in snapshot else _artist_totals(cd)
    )
    return totals_df.select("artist", "cd_count", *statistics.price_stat_exprs())


def start_price_activity(
    store: Store,
    cd: DataFrame,
    changes: DataFrame,
    trigger: Trigger = EVERY_MINUTE,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Count price changes, distinct ASINs and invalid prices per date and label."""
    events_df = changes.select("change_id", "changed_at", "asin", "new_price")
    update_fn = partial(_update_price_activity, cd)
    return publish_deduplicated_batches(
        events_df, store, "price_activity", update_fn, trigger, watermark_delay
    )


def price_activity(snapshot: Snapshot) -> DataFrame:
    return snapshot.get("price_activity", PRICE_ACTIVITY_SCHEMA)


def start_lookup_hits(
    store: Store,
    catalog: Catalog,
    requests: DataFrame,
    trigger: Trigger = EVERY_MINUTE,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Count CD, disc and artist lookups per hour, and how many have a match in ``catalog``."""
    update_fn = partial(
        _update_lookup_hits, materialize(lookups.get_answerable_requests(catalog))
    )
    monitored_df = lookups.normalize_arguments(
        lookups.filter_by_request_type(requests, "cd", "disc", "artist")
    )
    events_df = monitored_df.select(
        "request_id", "requested_at", *lookups.ARGUMENT_COLUMNS
    )
    return publish_deduplicated_batches(
        events_df, store, "lookup_hits", update_fn, trigger, watermark_delay
    )


def lookup_hits(snapshot: Snapshot) -> DataFrame:
    return snapshot.get("lookup_hits", LOOKUP_HITS_SCHEMA)


def _update_artist_totals(cd: DataFrame, base: Snapshot, files: DataFrame) -> Snapshot:
    """Add new CDs to the artist totals, tracking them in ``counted_asins`` to avoid double counting."""
    columns = ["asin", "artist", "low_new_price", "low_used_price"]
    candidates_df = materialize(
        admission.first_per_asin(items.get_valid_items(files), columns)
    )
    if "counted_asins" in base:
        new_df = candidates_df.join(
            filter_by_keys(base["counted_asins"], candidates_df, ["asin"]),
            "asin",
            "left_anti",
        )
    else:
        new_df = candidates_df.join(cd, "asin", "left_anti").unionByName(
            cd.select(*columns)
        )
    totals_df = _artist_totals(new_df)
    draft = merge_totals(
        base, "artist_totals", ["artist"], totals_df, statistics.PRICE_MERGE_FUNCTIONS
    )
    return draft.append(counted_asins=new_df.select("asin"))


def _artist_totals(cd: DataFrame) -> DataFrame:
    return cd.groupBy("artist").agg(*statistics.price_total_exprs())


def _update_price_activity(
    cd: DataFrame, base: Snapshot, changes: DataFrame
) -> Snapshot:
    """Update the daily totals, using ``active_asins`` to count each ASIN only once per day."""
    keys = ["change_date", "asin"]
    daily_df = materialize(_daily_totals_per_cd(changes))
    first_seen_df = daily_df.select(*keys).dropna()
    if "active_asins" in base:
        recent_df = base["active_asins"].where(not_before(daily_df, "change_date"))
        first_seen_df = first_seen_df.join(
            filter_by_keys(recent_df, daily_df, keys), keys, "left_anti"
        )
    counts_df = union_all(daily_df, first_seen_df.selectExpr("*", "1 AS asin_count"))
    labels_df = filter_by_keys(cd.select("asin", "label"), daily_df, ["asin"])
    totals_df = counts_df.fillna(0, ["asin_count"]).join(labels_df, "asin", "left")
    draft = merge_totals(
        base,
        "price_activity",
        ["change_date", "label"],
        totals_df,
        _ACTIVITY_MERGE_FUNCTIONS,
    )
    return draft.append(active_asins=first_seen_df)


def _daily_totals_per_cd(changes: DataFrame) -> DataFrame:
    cents = to_cents("new_price")
    valid_cents = F.when(is_valid_price(cents), cents)
    group_keys = F.to_date("changed_at").alias("change_date"), clean_asin().alias(
        "asin"
    )
    return changes.groupBy(*group_keys).agg(
        F.count("*").alias("change_count"),
        F.count_if(valid_cents.isNull()).alias("bad_price_count"),
        to_price(F.min(valid_cents)).alias("min_price"),
        to_price(F.max(valid_cents)).alias("max_price"),
    )


def _update_lookup_hits(
    answerable: DataFrame, base: Snapshot, requests: DataFrame
) -> Snapshot:
    # Avoid date_trunc: it converts through the session time zone, where DST may skip an hour.
    midnight = F.to_date("requested_at").cast("timestamp_ntz")
    hour_start = F.timestamp_add("HOUR", F.hour("requested_at"), midnight).alias(
        "hour_start"
    )
    counts_df = materialize(
        requests.groupBy(hour_start, *lookups.ARGUMENT_COLUMNS).count()
    )
    hits_df = filter_by_keys(
        answerable, counts_df, lookups.ARGUMENT_COLUMNS
    ).withColumn("hit", F.lit(True))
    totals_df = lookup(
        counts_df, hits_df, lookups.ARGUMENT_COLUMNS, "left", match_nulls=True
    ).selectExpr(
        "hour_start",
        "request_type",
        "count AS request_count",
        "if(hit, count, 0) AS hit_count",
    )
    return merge_totals(
        base,
        "lookup_hits",
        ["hour_start", "request_type"],
        totals_df,
        _HIT_MERGE_FUNCTIONS,
    )
