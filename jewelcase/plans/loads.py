"""Load the feed or staged rows into the catalogue, or preview the rows a load would insert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.jobs import cycles, loading, reports
from jewelcase.operators import admission, items, views
from jewelcase.operators.items import POSITION_COLUMNS
from jewelcase.plans.outputs import resolve_output_folder, create_seeded_store
from jewelcase.schema import CD, DISC, TRACK, Table
from jewelcase.sources.store import Snapshot, Store
from jewelcase.sources.tables import Tables, write_table


def load_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dry-run a load: report whether each feed item is accepted, rejected or skipped, and why."""
    tables = Tables(spark, data_dir)
    audit_df = reports.audit_load(
        tables.catalog(), tables["feed_files"], resolve_output_folder(spark, output)
    )
    return audit_df.drop("errors")


def admit_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items a load would insert: the first valid item for each new ASIN."""
    columns = [*POSITION_COLUMNS, *CD.columns]
    return _get_admitted_items(Tables(spark, data_dir), columns).select(*columns)


def insert_cd(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rows a load would insert into ``cd`` to a separate table and return them."""
    return _write_added_rows(Tables(spark, data_dir), CD, output)


def insert_disc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rows a load would insert into ``disc`` to a separate table and return them."""
    return _write_added_rows(Tables(spark, data_dir), DISC, output)


def insert_track(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rows a load would insert into ``track`` to a separate table and return them."""
    return _write_added_rows(Tables(spark, data_dir), TRACK, output)


def load_staged_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge staged rows into the catalogue atomically per CD and return each ASIN's outcome."""
    tables = Tables(spark, data_dir)
    snapshot = loading.merge_staged(
        create_seeded_store(tables, output), tables.staged(), run_id="staged"
    )
    return snapshot.latest_entries("staged_outcomes").drop("broken_rules")


LOAD_STAGED_ROWS_SQL = """
WITH c AS (SELECT * REPLACE (rtrim(asin, ' ') AS asin) FROM staged_cd),
d AS (SELECT rtrim(cd_asin, ' ') AS asin, number FROM staged_disc),
t AS (SELECT rtrim(cd_asin, ' ') AS asin, disc_number, title, number FROM staged_track),
members AS (
    SELECT asin, 'cd' AS kind,
           length(artist) <= 100 AND length(label) <= 100 AND length(title) <= 100
           AND trunc(low_new_price * 100) BETWEEN 0 AND 999999
           AND trunc(low_used_price * 100) BETWEEN 0 AND 999999 AS sound
    FROM c
    UNION ALL
    SELECT asin, 'disc', number >= 1 AND count(*) OVER (PARTITION BY asin, number) = 1 FROM d
    UNION ALL
    SELECT asin, 'track',
           number >= 1 AND length(title) <= 100
           AND count(*) OVER (PARTITION BY asin, disc_number, title, number) = 1
           AND EXISTS (SELECT 1 FROM d WHERE d.asin = t.asin AND d.number = t.disc_number)
    FROM t),
checked AS (
    SELECT asin, count(*) FILTER (kind = 'disc') AS discs,
           count(*) FILTER (kind = 'track') AS tracks,
           CASE WHEN count(*) FILTER (kind = 'cd') <> 1 OR length(asin) > 10
                     OR bool_or(sound IS NOT TRUE) THEN 'invalid'
                WHEN asin IN (SELECT asin FROM cd) THEN 'duplicate_asin' ELSE 'loaded' END AS status
    FROM members WHERE asin IS NOT NULL GROUP BY asin)
SELECT asin, status, if(status = 'loaded', discs, 0) AS discs_added,
       if(status = 'loaded', tracks, 0) AS tracks_added
FROM checked
"""


def feed_price_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed (insert new CDs, reprice existing ones); return every CD with its action."""
    tables = Tables(spark, data_dir)
    snapshot = loading.merge_feed_prices(
        create_seeded_store(tables, output), tables["feed_files"], "merge"
    )
    return _cds_with_action(snapshot, otherwise="not_offered")


def replace_from_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload each feed CD from its latest valid item; return the catalogue, one row per track."""
    tables = Tables(spark, data_dir)
    snapshot = loading.replace_from_feed(
        create_seeded_store(tables, output), tables["feed_files"], "replace"
    )
    cd_df = _cds_with_action(snapshot, otherwise="kept")
    flattened_df = views.one_row_per_track(
        Catalog(cd_df, snapshot["disc"], snapshot["track"])
    )
    return flattened_df.select(*flattened_df.drop("action").columns, "action")


def repair_swapped_title_label(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Use the feed to fix swapped titles and labels; return every CD with a ``repaired`` flag."""
    tables = Tables(spark, data_dir)
    snapshot = loading.repair_swapped_fields(
        create_seeded_store(tables, output), tables["feed_files"], "repair"
    )
    is_repaired = (F.col("action") == "repaired").alias("repaired")
    return _cds_with_action(snapshot, otherwise="kept").select(*CD.columns, is_repaired)


def catalog_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed, apply all price changes and deletes, then publish and return the listing."""
    tables = Tables(spark, data_dir)
    snapshot = _run_refresh(tables, create_seeded_store(tables, output))
    return views.numbered_listing(snapshot.catalog(), count_tracks=True)


def refresh_changelog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the CD, disc and track rows that a refresh deletes or inserts, for replication."""
    tables = Tables(spark, data_dir)
    store = create_seeded_store(tables, output)
    return cycles.changelog(store, _run_refresh(tables, store).version)


def _run_refresh(tables: Tables, store: Store) -> Snapshot:
    input_dfs = (
        tables[name] for name in ("feed_files", "price_changes", "delete_requests")
    )
    return cycles.refresh(store, *input_dfs, run_id="refresh")


def _get_admitted_items(tables: Tables, columns: list[str]) -> DataFrame:
    validated_df = items.with_errors(items.parse_feed_items(tables["feed_files"]))
    return admission.select_items_to_insert(validated_df, tables["cd"], columns)


def _write_added_rows(tables: Tables, table: Table, output: str | None) -> DataFrame:
    inserts = admission.flatten_to_catalog(
        _get_admitted_items(tables, admission.LOAD_COLUMNS)
    )
    return write_table(inserts[table], resolve_output_folder(tables.spark, output))


def _cds_with_action(snapshot: Snapshot, otherwise: str) -> DataFrame:
    actions_df = snapshot.latest_entries("feed_actions")
    return snapshot["cd"].join(actions_df, "asin", "left").fillna(otherwise, ["action"])
