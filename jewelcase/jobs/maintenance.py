"""Jobs that reprice or delete stored CDs.

Only Parquet files containing an affected CD are rewritten. The ``price_outcomes`` audit table
records every processed price change with its status and before and after prices. A change replayed
after a late-arriving one is recorded again under a higher version; see ``late_changes``.
"""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from jewelcase.catalog import Catalog
from jewelcase.functions.text import clean_asin
from jewelcase.operators import deletes, late_changes, repricing
from jewelcase.schema import TABLES
from jewelcase.scratch import materialize
from jewelcase.session import run_concurrently
from jewelcase.sources.store import Snapshot, Store


def apply_price_changes(base: Snapshot, changes: DataFrame) -> Snapshot:
    """Return a draft with the changes applied, skipping ids processed by an earlier version."""
    has_history = "price_outcomes" in base
    if has_history:
        changes = late_changes.unhandled(changes, base["price_outcomes"])
    log_sizes = materialize(repricing.log_sizes(changes))
    draft, cd = base.take_out({"cd": log_sizes.select("asin")})
    if has_history:
        replay = late_changes.rewind(cd, base["price_outcomes"], changes)
        # Replayed changes can turn a CD into a hot key, so force a recount.
        cd = replay.prices
        changes = replay.changes
        log_sizes = None
    draft = draft.append(
        price_outcomes=base.stamp(repricing.ledger(cd, changes, log_sizes))
    )
    entries = draft.just_appended("price_outcomes")
    final_prices = materialize(repricing.closing_prices(entries))
    n_updated, n_rejected = run_concurrently(
        base.spark, [final_prices.count, repricing.refused(entries).count]
    )
    repriced = draft.append(cd=repricing.with_prices(cd, final_prices))
    return repriced.noting(cds_updated=n_updated, changes_refused=n_rejected)


def update_prices(
    store: Store, changes: DataFrame, run_id: str | None = None
) -> Snapshot:
    """Apply a table of price changes. Safe to rerun on the same log or one with new entries.

    Late-arriving changes are applied in event-time order even if later ones are already committed,
    so the resulting prices match a single run over the full log.
    """
    return store.update(partial(apply_price_changes, changes=changes), run_id)


def update_price(
    store: Store, asin: str, price: Decimal, run_id: str | None = None
) -> Snapshot:
    """Set one CD's new price, effective now. The change id is the negated version number."""

    def apply_change(base: Snapshot) -> Snapshot:
        change = store.spark.sql(
            """SELECT bigint(:id) AS change_id, :asin AS asin, :price AS new_price,
                      convert_timezone('UTC', localtimestamp()) AS changed_at""",
            {"id": -base.version - 1, "asin": asin, "price": Decimal(str(price))},
        )
        return apply_price_changes(base, change)

    return store.update(apply_change, run_id)


def refused_changes(snapshot: Snapshot) -> DataFrame:
    """Return the price changes rejected in this version, with the reason in ``status``."""
    return repricing.refused(snapshot.latest_entries("price_outcomes"))


def remove_targets(base: Snapshot, requests: DataFrame) -> Snapshot:
    """Return a draft with the requested CDs and discs deleted, cascading to their child rows."""
    asins = requests.select(clean_asin())
    draft, *affected = base.take_out(
        {table.name: asins.toDF(table.asin) for table in TABLES}
    )
    return draft.append(**deletes.surviving(Catalog(*affected), requests).by_name())


def apply_deletes(base: Snapshot, requests: DataFrame) -> Snapshot:
    """Run :func:`remove_targets` and record the deleted CD count. Reads ``requests`` only once."""
    targets = materialize(deletes.distinct_targets(requests))
    deleted_cds = deletes.removed(base.catalog(), targets).cd
    return remove_targets(base, targets).noting(cds_deleted=deleted_cds.count())


def delete(store: Store, requests: DataFrame, run_id: str | None = None) -> Snapshot:
    """Delete discs by ``asin, disc_number``. A null ``disc_number`` deletes the whole CD."""
    return store.update(partial(apply_deletes, requests=requests), run_id)


def delete_cds(
    store: Store, asins: str | DataFrame, run_id: str | None = None
) -> Snapshot:
    """Delete CDs and their discs and tracks, given one ASIN or a table with an ``asin`` column."""
    if isinstance(asins, str):
        asins = store.spark.sql("SELECT ? AS asin", [asins])
    return delete(store, asins.selectExpr("asin", "int(NULL) AS disc_number"), run_id)


def compact(store: Store) -> Snapshot:
    """Compact the small files that appends leave in every table.

    Catalogue tables are also sorted by primary key, so lookups can skip most row groups and a
    change touches only one file per table.
    """

    def rewrite_tables(base: Snapshot) -> Snapshot:
        rebalanced = {name: base[name].hint("rebalance") for name in base.schemas}
        sorted_catalog = base.catalog().map(
            lambda df, table: df.orderBy(*table.primary_key)
        )
        return base.overwrite(**rebalanced | sorted_catalog.by_name())

    return store.update(rewrite_tables)
