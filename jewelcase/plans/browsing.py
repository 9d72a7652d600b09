"""Read the stored catalogue: scans, the listing, lookups and exports."""

from pyspark.sql import DataFrame, SparkSession

from jewelcase.jobs import reports
from jewelcase.operators import lookups, nesting, views
from jewelcase.plans.outputs import resolve_output_folder
from jewelcase.sources.tables import Tables

LISTED_CDS_SQL = """
SELECT asin, artist, title AS cdtitle, label, low_new_price AS newprice,
       low_used_price AS usedprice, count(*) AS disccnt
FROM cd JOIN disc ON cd_asin = asin GROUP BY ALL
"""

REQUESTED_CDS_SQL = """
SELECT DISTINCT rtrim(asin, ' ') AS asin FROM lookup_requests
WHERE request_type = 'cd' AND asin IS NOT NULL
"""


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored CD, disc and track rows in one DataFrame."""
    return views.all_rows(Tables(spark, data_dir).catalog())


TABLE_SCAN_SQL = """
SELECT 'cd' AS table_name, asin, NULL::INT AS disc_number, NULL::INT AS track_number, title,
       artist, label, low_used_price, low_new_price
FROM cd
UNION ALL SELECT 'disc', cd_asin, number, NULL, NULL, NULL, NULL, NULL, NULL FROM disc
UNION ALL SELECT 'track', cd_asin, disc_number, number, title, NULL, NULL, NULL, NULL FROM track
"""


def join_cd_disc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per disc, with its CD's columns."""
    return views.join_cds_with_discs(Tables(spark, data_dir).catalog())


JOIN_CD_DISC_SQL = (
    "SELECT cd.*, number AS disc_number FROM cd JOIN disc ON cd_asin = asin"
)


def cd_with_disccnt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDs that have at least one disc, with their disc counts."""
    return views.cd_with_disccnt(Tables(spark, data_dir).catalog())


CD_WITH_DISCCNT_SQL = """
SELECT cd.*, count(*) AS disccnt FROM cd JOIN disc ON cd_asin = asin GROUP BY ALL
"""


def list_cds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text report of the CDs that have at least one disc, numbered by artist and title."""
    return reports.write_listing(
        Tables(spark, data_dir).catalog(), resolve_output_folder(spark, output)
    )


LIST_CDS_SQL = f"""
SELECT row_number() OVER (ORDER BY artist, cdtitle, asin) AS row_no, * FROM ({LISTED_CDS_SQL})
"""


def cd_by_asin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching listing row, if any, for each logged CD lookup."""
    tables = Tables(spark, data_dir)
    requests_df = lookups.filter_by_request_type(
        tables["lookup_requests"], "cd"
    ).select("request_id", "asin")
    return lookups.find_cds(tables.catalog(), requests_df.distinct())


CD_BY_ASIN_SQL = f"""
SELECT DISTINCT request_id, listed.*
FROM lookup_requests r JOIN ({LISTED_CDS_SQL}) listed ON listed.asin = rtrim(r.asin, ' ')
WHERE request_type = 'cd'
"""


def discs_of_cd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disc numbers of each requested CD, in ascending order."""
    tables = Tables(spark, data_dir)
    return lookups.find_discs(
        tables.catalog(),
        lookups.filter_by_request_type(tables["lookup_requests"], "cd"),
    )


DISCS_OF_CD_SQL = f"""
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY number)::INT AS disc_pos,
       number AS disc_number
FROM ({REQUESTED_CDS_SQL}) JOIN disc ON cd_asin = asin
"""


def tracks_of_disc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks of each requested disc, in track order."""
    tables = Tables(spark, data_dir)
    return lookups.find_tracks(
        tables.catalog(),
        lookups.filter_by_request_type(tables["lookup_requests"], "disc"),
    )


TRACKS_OF_DISC_SQL = """
SELECT cd_asin AS asin, disc_number,
       row_number() OVER (PARTITION BY cd_asin, disc_number ORDER BY number, title)::INT
           AS track_pos,
       number AS tracknum, title AS tracktitle
FROM track t SEMI JOIN lookup_requests r
    ON request_type = 'disc' AND rtrim(r.asin, ' ') = cd_asin AND r.disc_number = t.disc_number
"""


def cd_detail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one nested record per listed CD and return them flattened to one row per track."""
    catalog = Tables(spark, data_dir).catalog()
    return nesting.flatten_details(
        reports.write_nested_details(catalog, resolve_output_folder(spark, output))
    )


CD_DETAIL_SQL = f"""
SELECT listed.*,
       row_number() OVER (PARTITION BY asin ORDER BY d.number, row_no, t.number, t.title)::INT
           AS entry_no,
       d.number AS disc_number, t.number AS tracknum, t.title AS tracktitle
FROM ({LISTED_CDS_SQL}) listed
JOIN (SELECT row_number() OVER () AS row_no, * FROM disc) d ON d.cd_asin = asin
LEFT JOIN track t ON t.cd_asin = asin AND t.disc_number = d.number
"""


def report_cd_detail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a detail report for each requested CD, with its discs and their track tables."""
    tables = Tables(spark, data_dir)
    requests_df = lookups.filter_by_request_type(tables["lookup_requests"], "cd")
    return reports.write_details(
        tables.catalog(), requests_df, resolve_output_folder(spark, output)
    )


REPORT_CD_DETAIL_SQL = f"""
WITH disc_texts AS (
    SELECT d.cd_asin AS asin, d.number,
           concat('\nDiscNum: ', d.number, '\nTRACKNUM\tTRACKTITLE', string_agg(
               '\n' || t.number || '\t''' || title || '''', '' ORDER BY t.number, title)) AS text
    FROM (SELECT row_number() OVER () AS row_no, * FROM disc) d
    LEFT JOIN track t ON t.cd_asin = d.cd_asin AND t.disc_number = d.number
    GROUP BY row_no, 1, 2),
cd_texts AS (
    SELECT asin, format('\n''{{}}''\t''{{}}''\t''{{}}''\t''{{}}''\t', asin, artist, cdtitle, label)
                 || concat_ws('\t', newprice, usedprice, disccnt) || discs AS text
    FROM ({LISTED_CDS_SQL})
    JOIN (SELECT asin, string_agg(text, '' ORDER BY number) AS discs FROM disc_texts GROUP BY 1)
        USING (asin))
SELECT asin, (text IS NOT NULL)::INT AS row_count,
       concat('ASIN\tARTIST\tCDTITLE\tLABEL\tNEWPRICE\tUSEDPRICE\tDISCCNT', text) AS report
FROM ({REQUESTED_CDS_SQL}) LEFT JOIN cd_texts USING (asin)
"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the catalogue returns for each logged request."""
    tables = Tables(spark, data_dir)
    return lookups.count_result_rows(tables.catalog(), tables["lookup_requests"])


ROW_COUNTS_SQL = f"""
WITH listed AS ({LISTED_CDS_SQL})
SELECT request_id, request_type, CASE
    WHEN request_type IN ('prices', 'artist') THEN 1
    WHEN request_type = 'list' THEN (SELECT count(*) FROM listed)
    WHEN request_type = 'cd' THEN (SELECT count(*) FROM listed WHERE asin = rtrim(r.asin, ' '))
    WHEN request_type = 'disc' THEN (
        SELECT count(*) FROM track
        WHERE cd_asin = rtrim(r.asin, ' ') AND disc_number = r.disc_number)
    END AS row_count
FROM (SELECT DISTINCT * FROM lookup_requests) r
"""


def export_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the staged CDs in the tab-separated report format, which works for any table."""
    staged_cd_df = Tables(spark, data_dir)["staged_cd"]
    return reports.export_table(
        staged_cd_df, ["row_id"], resolve_output_folder(spark, output)
    )


EXPORT_TSV_SQL = """
SELECT 0::BIGINT AS line_no,
       'ROW_ID\tASIN\tARTIST\tLABEL\tTITLE\tLOW_USED_PRICE\tLOW_NEW_PRICE' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY row_id), concat_ws('\t', row_id,
    ifnull('''' || asin || '''', 'null'), ifnull('''' || artist || '''', 'null'),
    ifnull('''' || label || '''', 'null'), ifnull('''' || title || '''', 'null'),
    ifnull(low_used_price::VARCHAR, 'null'), ifnull(low_new_price::VARCHAR, 'null'))
FROM staged_cd
"""


def export_catalog_xml(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the CDs that have tracks as feed files that another installation can load."""
    return reports.export_feed(
        Tables(spark, data_dir).catalog(), resolve_output_folder(spark, output)
    )
