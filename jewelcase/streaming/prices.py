"""Maintain current CD prices from a stream of changes that may be late, duplicated or out of order.

The stream maintains two tables: ``current_prices``, and ``price_ledger`` with the prices before and
after each change. A micro-batch rolls each affected CD back only as far as its earliest new change,
replays from there and appends the resulting entries. Late changes are never dropped, and existing
entries are never rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jewelcase.functions.text import clean_asin
from jewelcase.operators import late_changes, repricing
from jewelcase.operators.repricing import ORDER, PRICES, REFUSALS
from jewelcase.scratch import materialize
from jewelcase.sources.store import Snapshot, Store
from jewelcase.streaming.batches import EVERY_MINUTE, Trigger, publish_batches

CURRENT_PRICES_TABLE = "current_prices"
LEDGER_TABLE = "price_ledger"
COUNT_COLUMNS = ["applied_changes", "refused_changes"]


def start_repricing(
    store: Store, cd: DataFrame, changes: DataFrame, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain ``current_prices``, starting from the prices in ``cd``."""
    return publish_batches(changes, store, "prices", partial(apply_batch, cd), trigger)


def current_prices(snapshot: Snapshot, cd: DataFrame) -> DataFrame:
    """Return each CD's new and used prices, with running counts of applied and rejected changes."""
    if CURRENT_PRICES_TABLE in snapshot:
        return snapshot[CURRENT_PRICES_TABLE]
    return cd.selectExpr(
        "asin", *PRICES, *(f"0L AS {column}" for column in COUNT_COLUMNS)
    )


def apply_batch(cd: DataFrame, base: Snapshot, batch: DataFrame) -> Snapshot:
    """Return a draft equivalent to applying all changes so far, including this batch, in order."""
    draft = base
    prices_df = current_prices(base, cd)
    changes_df = batch
    if LEDGER_TABLE in base:
        draft, prices_df = draft.take_out(
            {CURRENT_PRICES_TABLE: batch.select(clean_asin().alias("asin"))}
        )
        replay = late_changes.rewind(prices_df, base[LEDGER_TABLE], batch)
        prices_df = materialize(_counted(replay.prices, replay.undone, -1))
        changes_df = replay.changes

    entries_df = repricing.ledger(prices_df, changes_df).where(
        "status <> 'unknown_asin'"
    )
    # Sort by event time so that scans for recent entries can skip most of each file.
    draft = draft.append(
        **{LEDGER_TABLE: base.stamp(entries_df).sortWithinPartitions("changed_at")}
    )
    entries_df = draft.just_appended(LEDGER_TABLE)
    updated_prices_df = repricing.with_prices(
        prices_df, repricing.closing_prices(entries_df)
    )
    return draft.append(
        **{CURRENT_PRICES_TABLE: _counted(updated_prices_df, entries_df, 1)}
    )


def compact_ledger(store: Store) -> Snapshot:
    """Rewrite the ledger in event-time order, dropping superseded entries."""

    def rewrite_ledger(base: Snapshot) -> Snapshot:
        return base.overwrite(
            **{LEDGER_TABLE: late_changes.in_force(base[LEDGER_TABLE]).orderBy(*ORDER)}
        )

    return store.update(rewrite_ledger)


def _counted(prices_df: DataFrame, entries_df: DataFrame, sign: int) -> DataFrame:
    """Add ledger entries to each CD's change counts, or subtract them if ``sign`` is -1."""
    counts_df = entries_df.groupBy("asin").agg(
        F.struct(
            F.count_if(F.col("status") == "applied").alias("applied_changes"),
            F.count_if(F.col("status").isin(REFUSALS)).alias("refused_changes"),
        ).alias("passed")
    )
    count_exprs = (
        f"{column} + {sign} * coalesce(passed.{column}, 0) AS {column}"
        for column in COUNT_COLUMNS
    )
    return prices_df.join(counts_df, "asin", "left").selectExpr(
        "asin", *PRICES, *count_exprs
    )
