"""Apply the log of delete requests."""

from pyspark.sql import DataFrame, SparkSession

from jewelcase.jobs import maintenance
from jewelcase.operators import deletes, views
from jewelcase.plans.browsing import TABLE_SCAN_SQL
from jewelcase.plans.outputs import create_seeded_store
from jewelcase.sources.tables import Tables

REACHED_ROWS_SQL = f"""
SELECT stored.*, delete_id, requested_at, if(request.disc_number IS NULL, 'cd', 'disc') AS cause
FROM (SELECT row_number() OVER () AS row_no, * FROM ({TABLE_SCAN_SQL})) stored
JOIN delete_requests request ON rtrim(request.asin, ' ') = stored.asin
WHERE request.disc_number IS NULL OR request.disc_number = stored.disc_number
"""


def delete_cd(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply CD-level deletes, cascading to discs and tracks, and return the remaining rows."""
    tables = Tables(spark, data_dir)
    requests_df = tables["delete_requests"].where("disc_number IS NULL")
    published = maintenance.delete_cds(create_seeded_store(tables, output), requests_df)
    return views.all_rows(published.catalog()).select(*views.ROW_KEY)


DELETE_CD_SQL = f"""
SELECT table_name, asin, disc_number, track_number, title
FROM ({TABLE_SCAN_SQL}) stored ANTI JOIN delete_requests request
    ON request.disc_number IS NULL AND rtrim(request.asin, ' ') = stored.asin
"""


def cascade_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply CD- and disc-level deletes, cascading to child rows, and return the deleted rows."""
    tables = Tables(spark, data_dir)
    maintenance.delete(create_seeded_store(tables, output), tables["delete_requests"])
    deleted = deletes.removed(tables.catalog(), tables["delete_requests"])
    return views.all_rows(deleted).select(*views.ROW_KEY, "cause")


CASCADE_DELETE_SQL = f"""
SELECT table_name, asin, disc_number, track_number, title, min(cause) AS cause
FROM ({REACHED_ROWS_SQL}) GROUP BY row_no, 1, 2, 3, 4, 5
"""


def delete_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CDs, discs and tracks that each request deletes when applied chronologically."""
    tables = Tables(spark, data_dir)
    return deletes.rows_removed_per_request(tables.catalog(), tables["delete_requests"])


DELETE_AUDIT_SQL = f"""
SELECT delete_id, count(*) FILTER (table_name = 'cd') AS cds_removed,
       count(*) FILTER (table_name = 'disc') AS discs_removed,
       count(*) FILTER (table_name = 'track') AS tracks_removed
FROM (SELECT DISTINCT delete_id FROM delete_requests)
LEFT JOIN (
    SELECT * FROM ({REACHED_ROWS_SQL})
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY requested_at, delete_id) = 1
) USING (delete_id)
GROUP BY delete_id
"""
