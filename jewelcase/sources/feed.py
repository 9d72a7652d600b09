"""Split the XML product feed into items.

A feed is a DataFrame with one row per delivered file: ``file_id`` (the load order),
``file_name``, ``fetched_at`` and ``xml_text``. ``xml_text`` holds either decoded text or raw bytes,
which are decoded using the document's declared encoding.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from jewelcase.operators.skew import lookup, repartition_for_fanout
from jewelcase.operators.text_batches import map_texts, small_batches
from jewelcase.scratch import materialize, materialize_as_table
from jewelcase.sources import feed_xml
from jewelcase.sources.feed_pieces import CHUNK_COLUMN, parse_or_cut
from jewelcase.sources.feed_xml import ALL_FIELDS, DOCUMENT_COLUMN

LARGE_FILE_BYTES = 8 << 20
PIECE_BYTES = 1 << 20
SMALL_FEED_BYTES_PER_CORE = 16 << 20


def split_into_items(
    files_df: DataFrame, fields: Collection[str] = ALL_FIELDS
) -> DataFrame:
    """Return one row per item, with ``fields`` as raw text plus the file's other columns.

    A file with no items yields one row with a null ``item_no``; ``file_fault`` indicates whether it
    is ``malformed`` or has the ``wrong_root``. Invalid content never fails the job.

    A single pass parses regular files and splits those over ``LARGE_FILE_BYTES`` into chunks for
    other tasks. Materializing that pass is skipped when the feed is known to have no large files,
    which is free to check from a folder listing and cheap to check for a tiny table.
    """
    is_cheap_to_scan = (
        "is_large" in files_df.columns
        or _estimate_size_bytes(files_df) <= LARGE_FILE_BYTES
    )
    files_df = flag_large_files(files_df)
    if is_cheap_to_scan and not _has_rows(files_df.where("is_large")):
        return _parse_files(repartition_if_small(files_df), fields)

    process_batches = partial(parse_or_cut, fields=fields, piece_bytes=PIECE_BYTES)
    output_schema = (
        _item_schema(files_df)
        .add(CHUNK_COLUMN, "integer")
        .add(DOCUMENT_COLUMN, "string")
    )
    with small_batches(files_df.sparkSession):
        first_pass_df = materialize_as_table(
            map_texts(repartition_if_small(files_df), process_batches, output_schema)
        )
    items_df = first_pass_df.where(F.isnull(CHUNK_COLUMN)).drop(
        CHUNK_COLUMN, DOCUMENT_COLUMN
    )
    chunks_df = first_pass_df.where(F.isnotnull(CHUNK_COLUMN)).select(
        *files_df.columns, CHUNK_COLUMN
    )
    return (
        items_df.unionByName(_parse_chunks(chunks_df, fields))
        if _has_rows(chunks_df)
        else items_df
    )


def flag_large_files(files_df: DataFrame) -> DataFrame:
    """Add the ``is_large`` column unless a folder listing has already supplied it."""
    is_large = F.octet_length(DOCUMENT_COLUMN) > LARGE_FILE_BYTES
    return (
        files_df
        if "is_large" in files_df.columns
        else files_df.withColumn("is_large", is_large)
    )


def repartition_if_small(files_df: DataFrame) -> DataFrame:
    """Repartition a small feed, which may have a single partition. Large feeds are not shuffled."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism, "file_id") if is_small(files_df) else files_df
    )


def is_small(files_df: DataFrame) -> bool:
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return _estimate_size_bytes(files_df) <= parallelism * SMALL_FEED_BYTES_PER_CORE


def _item_schema(files_df: DataFrame) -> StructType:
    passthrough_fields = [
        field for field in files_df.schema if field.name != DOCUMENT_COLUMN
    ]
    return StructType(
        passthrough_fields + from_arrow_type(feed_xml.ITEM_ROW_TYPE).fields
    )


def _parse_files(files_df: DataFrame, fields: Collection[str]) -> DataFrame:
    return map_texts(
        files_df,
        partial(feed_xml.split_documents, fields=fields),
        _item_schema(files_df),
    )


def _parse_chunks(chunks_df: DataFrame, fields: Collection[str]) -> DataFrame:
    """Parse chunks of large files in parallel, then renumber items sequentially per file."""
    chunk_key = ["file_id", CHUNK_COLUMN]
    # The last chunk may have no items; drop its placeholder row so the file does not appear empty.
    parsed_df = _parse_files(
        repartition_for_fanout(chunks_df, *chunk_key), fields
    ).where(f"item_no IS NOT NULL OR {CHUNK_COLUMN} = 0")
    with small_batches(chunks_df.sparkSession):
        items_df = materialize(parsed_df)
    counts_df = items_df.groupBy(*chunk_key).agg(F.count("item_no").alias("size"))
    running_total = F.sum("size").over(
        Window.partitionBy("file_id").orderBy(CHUNK_COLUMN)
    )
    offsets_df = counts_df.select(
        *chunk_key, (running_total - F.col("size")).cast("int").alias("offset")
    )
    renumbered_df = lookup(items_df, offsets_df, chunk_key).withColumn(
        "item_no", F.expr("item_no + offset")
    )
    return renumbered_df.drop(CHUNK_COLUMN, "offset")


def _has_rows(rows: DataFrame) -> bool:
    return _estimate_size_bytes(rows) > 0 and not rows.isEmpty()


def _estimate_size_bytes(files_df: DataFrame) -> int:
    """Estimate the size of the feed's source from plan statistics, without running a job."""
    leaf_nodes = files_df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
