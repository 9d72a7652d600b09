"""Run the batch load and delete jobs on every micro-batch.

The catalogue itself records which ASINs already exist, so these streams are stateless and never
drop late data.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jewelcase.catalog import Catalog
from jewelcase.jobs import loading, maintenance
from jewelcase.jobs.loading import LoadOptions
from jewelcase.operators import views
from jewelcase.operators.items import POSITION_COLUMNS
from jewelcase.sources.feed_folders import FeedFolder, watch_folder
from jewelcase.sources.store import Snapshot, Store
from jewelcase.streaming.batches import EVERY_MINUTE, Trigger, publish_batches

FOLLOWED_FILES_TABLE = "followed_files"


def start_loading(
    store: Store,
    files: DataFrame,
    trigger: Trigger = EVERY_MINUTE,
    options: LoadOptions = LoadOptions(),
) -> StreamingQuery:
    """Load feed files as they arrive. Equivalent to one batch load if they arrive in ID order."""
    update_fn = partial(loading.add_feed, options=options)
    return publish_batches(files, store, "load", update_fn, trigger)


def start_folder_ingestion(
    store: Store,
    folder: str,
    trigger: Trigger = EVERY_MINUTE,
    options: LoadOptions = LoadOptions(),
    assume_utf8: bool = False,
) -> StreamingQuery:
    """Ingest XML files as they arrive in a folder, recording their URIs in ``followed_files``.

    Each micro-batch loads all pending files exactly as a batch load of a folder would: ordered by
    file number and path rather than arrival time, and including empty and very large files.
    """

    def load_pending_files(base: Snapshot, _: DataFrame) -> Snapshot:
        processed_df = (
            base[FOLLOWED_FILES_TABLE] if FOLLOWED_FILES_TABLE in base else None
        )
        pending_files = FeedFolder(store.spark, folder, processed_df)
        draft = loading.add_feed(base, pending_files.read(assume_utf8), options)
        return draft.append(
            **{FOLLOWED_FILES_TABLE: pending_files.listing.select("address", "file_id")}
        )

    file_events_df = watch_folder(store.spark, folder)
    return publish_batches(file_events_df, store, "follow", load_pending_files, trigger)


def start_deleting(
    store: Store, requests: DataFrame, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Delete CDs and discs as requests arrive. No version ever contains orphaned rows."""
    return publish_batches(
        requests, store, "deletes", maintenance.remove_targets, trigger
    )


def loaded_cds(snapshot: Snapshot) -> DataFrame:
    """Return the stored CDs loaded from a feed, with their feed position and disc and track counts."""
    outcomes_schema = "file_id bigint, item_no int, asin string, status string"
    outcomes_df = snapshot.get("item_outcomes", outcomes_schema)
    positions_df = outcomes_df.where("status = 'loaded'").select(
        "asin", *POSITION_COLUMNS
    )
    loaded_df = snapshot["cd"].join(positions_df, "asin")
    return views.with_disc_and_track_counts(
        Catalog(loaded_df, snapshot["disc"], snapshot["track"])
    )
