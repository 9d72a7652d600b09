"""Commit each micro-batch of a stream as one store version, with exactly-once semantics."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jewelcase.operators.late_changes import not_before
from jewelcase.operators.skew import filter_by_keys
from jewelcase.scratch import materialize
from jewelcase.sources.store import Snapshot, Store

# Keyword arguments for DataStreamWriter.trigger.
Trigger = dict[str, Any]
EVERY_MINUTE: Trigger = {"processingTime": "1 minute"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Keep state on disk in RocksDB and checkpoint only its changelog. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    update_fn: Callable[[Snapshot, DataFrame], Snapshot],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that commits ``update_fn(latest snapshot, batch)`` for each micro-batch.

    The batch ID is committed with the data, so a batch that Spark replays after a restart is
    detected and skipped. Restarting with the same ``name`` resumes from the checkpoint, which is
    kept inside the store.
    """
    spark = store.spark

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = (
            f"{name} {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        if store.latest().has_finished(run_id, batch_id):
            # Streaming state only advances if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.update(
                lambda base: update_fn(base, _rebind_to_session(batch_df, spark)),
                run_id,
                batch_id,
            )

    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{store.location}/streams/{name}"
    ).start()


def publish_deduplicated_batches(
    events_df: DataFrame,
    store: Store,
    name: str,
    update_fn: Callable[[Snapshot, DataFrame], Snapshot],
    trigger: Trigger,
    watermark_delay: str | None,
) -> StreamingQuery:
    """Like :func:`publish_batches`, but deduplicate events before passing them to ``update_fn``.

    The first two columns of ``events_df`` must be the event ID and event time. With a
    ``watermark_delay``, such as ``'8 days'``, recent IDs are kept in streaming state and rows
    behind the watermark are dropped. Without one, late rows are always accepted, so seen events are
    stored in the table ``NAME_calls``, which unlike streaming state can grow without bound.
    Duplicates share the original's event time, so only recent files are scanned.
    """
    id_column, time_column = events_df.columns[:2]
    if watermark_delay:
        timestamped_df = events_df.withColumn(
            "event_time", F.col(time_column).cast("timestamp")
        )
        watermarked_df = timestamped_df.withWatermark("event_time", watermark_delay)
        deduplicated_df = watermarked_df.dropDuplicates([id_column, "event_time"]).drop(
            "event_time"
        )
        with _temporary_conf_defaults(store.spark, STATE_SETTINGS):
            return publish_batches(deduplicated_df, store, name, update_fn, trigger)

    table = f"{name}_calls"

    def apply_new_events(base: Snapshot, batch_df: DataFrame) -> Snapshot:
        new_events_df = batch_df.distinct()
        if table in base:
            seen_df = filter_by_keys(
                base[table].where(not_before(batch_df, time_column)),
                batch_df,
                [id_column],
            )
            new_events_df = new_events_df.join(seen_df, id_column, "left_anti")
        draft = base.append(**{table: new_events_df})
        return update_fn(draft, draft.just_appended(table))

    return publish_batches(events_df, store, name, apply_new_events, trigger)


def merge_totals(
    base: Snapshot,
    table: str,
    keys: list[str],
    updates_df: DataFrame,
    merge_functions: dict[str, Callable[[str], Column]],
) -> Snapshot:
    """Return a draft with ``updates_df`` upserted into ``table``, aggregating rows by ``keys``."""
    draft = base
    df = updates_df.select(*keys, *merge_functions)
    if table in base:
        df = materialize(df)
        draft, existing_df = base.take_out({table: df.select(*keys)})
        df = df.unionByName(existing_df)
    merged_df = df.groupBy(*keys).agg(
        *(merge_fn(name).alias(name) for name, merge_fn in merge_functions.items())
    )
    return draft.append(**{table: merged_df})


def _rebind_to_session(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a batch to ``spark``, since a stateful query disables AQE in its own session."""
    view = f"batch_{uuid.uuid4().hex}"
    batch_df.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
