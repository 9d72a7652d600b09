"""Validate staged rows against the catalogue's constraints, with one query per constraint type."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.operators import integrity, views
from jewelcase.schema import TABLES, Table
from jewelcase.sources.tables import Tables


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls, overlong strings and out-of-range prices in the staged tables."""
    violations_df = _run_check(Tables(spark, data_dir), integrity.domain_violations)
    return violations_df.select("table_name", "row_id", "column_name", "rule_name")


CHECK_DOMAINS_SQL = """
WITH tests AS (
    SELECT 'staged_cd' AS table_name, row_id,
           unnest(['asin', 'artist', 'label', 'title', 'low_used_price', 'low_new_price']) AS name,
           unnest([length(rtrim(asin, ' ')) > 10, length(artist) > 100, length(label) > 100,
                   length(title) > 100, abs(low_used_price) >= 10000,
                   abs(low_new_price) >= 10000]) AS exceeds
    FROM staged_cd
    UNION ALL
    SELECT 'staged_disc', row_id, unnest(['cd_asin', 'number']),
           unnest([length(rtrim(cd_asin, ' ')) > 10, number <> number])
    FROM staged_disc
    UNION ALL
    SELECT 'staged_track', row_id, unnest(['cd_asin', 'disc_number', 'title', 'number']),
           unnest([length(rtrim(cd_asin, ' ')) > 10, disc_number <> disc_number,
                   length(title) > 100, number <> number])
    FROM staged_track)
SELECT table_name, row_id, name AS column_name,
       CASE WHEN exceeds IS NULL THEN 'not_null'
            WHEN name LIKE '%price' THEN 'out_of_range' ELSE 'too_long' END AS rule_name
FROM tests WHERE exceeds IS NOT FALSE
"""


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in each staged table."""

    def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
        return integrity.duplicate_keys(
            df, table, F.min("row_id").alias("first_row_id")
        )

    key_exprs = [*views.DISC_KEY, "title AS track_title", "track_number"]
    violations_df = _run_check(Tables(spark, data_dir), find_duplicate_keys)
    return violations_df.selectExpr("table_name", *key_exprs, "copies", "first_row_id")


CHECK_PRIMARY_KEYS_SQL = """
SELECT table_name, rtrim(code, ' ') AS asin, disc_number, track_title, track_number,
       count(*) AS copies, min(row_id) AS first_row_id
FROM (
    SELECT 'staged_track' AS table_name, row_id, cd_asin AS code, disc_number,
           title AS track_title, number AS track_number
    FROM staged_track WHERE disc_number NOT NULL AND title NOT NULL AND number NOT NULL
    UNION ALL
    SELECT 'staged_disc', row_id, cd_asin, number, NULL, NULL FROM staged_disc WHERE number NOT NULL
    UNION ALL
    SELECT 'staged_cd', row_id, asin, NULL, NULL, NULL FROM staged_cd)
WHERE code NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned staged rows: discs without a parent CD and tracks without a parent disc."""
    tables = Tables(spark, data_dir)

    def find_orphans(df: DataFrame, table: Table) -> DataFrame:
        return integrity.orphans(
            df, table, tables[f"staged_{table.foreign_key.parent.name}"]
        )

    violations_df = _run_check(
        tables, find_orphans, tuple(table for table in TABLES if table.foreign_key)
    )
    return violations_df.select("table_name", "row_id", "rule_name", *views.DISC_KEY)


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'staged_disc' AS table_name, row_id, 'fkey_cd' AS rule_name, rtrim(cd_asin, ' ') AS asin,
       number AS disc_number
FROM staged_disc ANTI JOIN staged_cd c ON rtrim(c.asin, ' ') = rtrim(cd_asin, ' ')
WHERE cd_asin NOT NULL
UNION ALL
SELECT 'staged_track', row_id, 'fkey_disc', rtrim(cd_asin, ' '), disc_number
FROM staged_track t ANTI JOIN staged_disc d
    ON rtrim(d.cd_asin, ' ') = rtrim(t.cd_asin, ' ') AND d.number = t.disc_number
WHERE cd_asin NOT NULL AND disc_number NOT NULL
"""


def check_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with a negative price, or a disc or track number below 1."""
    violations_df = _run_check(Tables(spark, data_dir), integrity.check_violations)
    return violations_df.select("table_name", "row_id", "rule_name")


CHECK_PREDICATES_SQL = """
SELECT 'staged_cd' AS table_name, row_id, 'check_prices' AS rule_name
FROM staged_cd WHERE low_used_price <= -0.01 OR low_new_price <= -0.01
UNION ALL SELECT 'staged_disc', row_id, 'check_disc_number' FROM staged_disc WHERE number < 1
UNION ALL SELECT 'staged_track', row_id, 'check_track_number' FROM staged_track WHERE number < 1
"""


def _run_check(
    tables: Tables,
    check: Callable[[DataFrame, Table], DataFrame],
    table_defs: tuple[Table, ...] = TABLES,
) -> DataFrame:
    """Run a check on the staged tables and union the violations under common column names."""
    violation_dfs = []
    for table in table_defs:
        table_name = f"staged_{table.name}"
        df = views.to_common_names(check(tables[table_name], table), table)
        violation_dfs.append(df.withColumn("table_name", F.lit(table_name)))
    return views.union_all(*violation_dfs)
