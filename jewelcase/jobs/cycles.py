"""Jobs that combine loading, repricing and deleting."""

from datetime import datetime

from pyspark.sql import DataFrame

from jewelcase.catalog import Catalog
from jewelcase.jobs import loading, maintenance
from jewelcase.operators import deletes, history, repricing, views
from jewelcase.sources.store import Snapshot, Store


def refresh(
    store: Store,
    files: DataFrame,
    changes: DataFrame,
    delete_requests: DataFrame,
    run_id: str,
) -> Snapshot:
    """Load a feed, apply price changes and then deletes, and commit the result as one version.

    Each stage builds on the previous stage's uncommitted draft, so changes and deletes apply to
    newly loaded CDs, readers see the old catalogue until the commit, and a restart never applies a
    stage twice. Rejected items go to ``item_outcomes`` and rejected changes to ``price_outcomes``.
    """

    def apply_stages(base: Snapshot) -> Snapshot:
        loaded = loading.add_feed(base, files)
        repriced = maintenance.apply_price_changes(loaded, changes)
        return maintenance.apply_deletes(repriced, delete_requests)

    return store.update(apply_stages, run_id)


def changelog(store: Store, version: int) -> DataFrame:
    """Return the rows removed and added by a version, for downstream replication.

    Reads only the files that differ from the previous version.
    """
    before = store.at(version - 1)
    after = store.at(version)
    old_rows = before.rows_not_shared_with(after)
    new_rows = after.rows_not_shared_with(before)
    return views.diff_catalogs(old_rows, new_rows)


def recover(
    target: Store,
    baseline: Catalog,
    changes: DataFrame,
    delete_requests: DataFrame,
    as_of: datetime,
) -> Snapshot:
    """Replay changes and deletes on ``baseline`` up to ``as_of`` and commit to ``target``."""
    entries = repricing.ledger(
        baseline.cd, history.filter_as_of(changes, "changed_at", as_of)
    )
    cd = repricing.with_prices(baseline.cd, repricing.closing_prices(entries))
    requests = history.filter_as_of(delete_requests, "requested_at", as_of)
    recovered = deletes.surviving(Catalog(cd, baseline.disc, baseline.track), requests)
    return target.update(lambda base: base.overwrite(**recovered.by_name()))
