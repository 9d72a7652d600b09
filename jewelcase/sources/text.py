"""Write ordered text in parallel. Reading the part files in numeric order preserves line order."""

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jewelcase.operators.rendering import tsv_header, tsv_line
from jewelcase.sources.folders import Folder

log = logging.getLogger(__name__)

SUMMARY_FILE = "_summary.json"


def write_lines(lines: DataFrame, folder: str, header: str | None = None) -> int:
    """Write a string column to a new folder, preserving row order, and return the row count.

    The header, if given, is written once before the rows, even if there are none. The row count is
    also saved to ``SUMMARY_FILE`` in the same folder.
    """
    observation = Observation()
    output_df = lines.observe(observation, F.count("*").alias("rows"))
    if header is not None:
        output_df = (
            lines.sparkSession.range(1, numPartitions=1)
            .select(F.lit(header))
            .union(output_df)
        )
    output_df.write.text(folder)
    row_count = observation.get["rows"]
    Folder(lines.sparkSession, folder).create_text(
        SUMMARY_FILE, json.dumps({"rows": row_count})
    )
    log.info("Wrote %d rows to %s", row_count, folder)
    return row_count


def write_tsv(rows: DataFrame, folder: str) -> int:
    """Write a DataFrame in the TSV report format and return the number of data rows."""
    return write_lines(
        rows.select(tsv_line(rows.schema)), folder, tsv_header(rows.columns)
    )


def read_report_row_count(spark: SparkSession, folder: str) -> int:
    """Return a report's data row count. The line count may be higher, as values can contain newlines."""
    return json.loads(Folder(spark, folder).read_text(SUMMARY_FILE))["rows"]
