"""Remove boilerplate lines repeated across documents, such as menus, notices and licence headers.

A line's deduplication key is the line with whitespace trimmed and A-Z lowercased, represented by
128 bits of its SHA-256 hash. Only DataFrame functions are used. :func:`dedup_lines` deduplicates a
full corpus, and :func:`dedup_batch` works incrementally with a persistent :class:`LineIndex`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jewelcase.llm import frames
from jewelcase.llm.line_index import LineIndex
from jewelcase.operators.skew import broadcast_if_small, lookup
from jewelcase.scratch import materialize_as_table, create_scratch_folder

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def dedup_lines(
    docs: DataFrame, min_length: int = 40, min_docs: int = 5, batches: int = 4
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_docs`` documents.

    Keys shorter than ``min_length`` code points are ignored. The largest ``doc_id`` containing a
    duplicate key keeps all its occurrences. The corpus is indexed in ``batches`` id ranges, in
    descending order; the batch count affects only the query plan. Returns ``kept_text, n_lines,
    n_dropped`` for every input row, with the row nested in a ``doc`` struct to avoid column name
    collisions.

    Null or empty text counts as one empty line. Rows with the same id count as one document, and
    all are returned. A null id sorts below all other ids. Empty input produces empty output.
    """
    spark = docs.sparkSession
    lines = materialize_as_table(hash_lines(docs, min_length))
    index = LineIndex(spark, create_scratch_folder(spark, "lines"), min_docs)
    for batch_filter in _build_id_range_filters(lines, batches):
        index.add(lines.where(batch_filter))
    return remove_lines(docs, lines, index)


def dedup_batch(
    docs: DataFrame, index: LineIndex, batch_no: int, min_length: int = 40
) -> DataFrame:
    """Add a batch of new ids to ``index`` and deduplicate its lines against the corpus so far.

    The output schema and edge cases match :func:`dedup_lines`. Earlier batches are neither reread
    nor changed. The call is idempotent per ``batch_no``: a replayed batch, such as one from
    ``foreachBatch`` after a restart, is counted once and returns the same rows.
    """
    lines = materialize_as_table(hash_lines(docs, min_length))
    index.add(lines, batch_no)
    return remove_lines(docs, lines, index)


def hash_lines(docs: DataFrame, min_length: int = 40) -> DataFrame:
    """Return ``doc_id, row_hash, line_no, line_hash`` for lines whose key meets ``min_length``."""
    texts = docs.select(
        "doc_id", frames.row_hash("text"), _split_lines().alias("lines")
    )
    lines = texts.select(
        *frames.ROW_KEY, F.posexplode_outer("lines").alias("line_no", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(frames.WHITE_SPACE)))
    # lower is much faster than translate but also changes non-ASCII letters, so use it only on
    # ASCII lines.
    key = F.when(F.octet_length("line") == F.length("line"), F.lower("line")).otherwise(
        F.translate("line", CAPITALS, CAPITALS.lower())
    )
    line_hash = F.unhex(F.substring(F.sha2(key, 256), 1, 32))
    eligible_lines = trimmed.where(F.length("line") >= min_length)
    return eligible_lines.select(
        *frames.ROW_KEY, "line_no", line_hash.alias("line_hash")
    )


def remove_lines(docs: DataFrame, lines: DataFrame, index: LineIndex) -> DataFrame:
    """Remove from ``docs`` the hashed ``lines`` that are duplicates owned by another document."""
    duplicates = broadcast_if_small(materialize_as_table(index.repeated()))
    lines_to_drop = lookup(lines, duplicates, ["line_hash"]).where(
        "NOT doc_id <=> owner"
    )
    drops_by_row = materialize_as_table(
        lines_to_drop.groupBy(*frames.ROW_KEY).agg(
            F.collect_set("line_no").alias("dropped")
        )
    )
    drops_by_row = broadcast_if_small(drops_by_row, F.size("dropped").cast("long") * 4)

    rows = docs.select(F.struct("*").alias("doc"), "doc_id", frames.row_hash("text"))
    joined = lookup(rows, drops_by_row, frames.ROW_KEY, "left", match_nulls=True)
    with_lines = joined.select("doc", "dropped", "doc.text").withColumn(
        "lines", _split_lines()
    )
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept_text = F.array_join(
        F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return with_lines.select(
        "doc",
        F.when(F.isnull("dropped"), frames.text_or_empty())
        .otherwise(kept_text)
        .alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
    )


def _split_lines() -> Column:
    return F.split(frames.text_or_empty(), "\n")


def _build_id_range_filters(lines: DataFrame, n_ranges: int) -> list[Column]:
    """Build filters that split the ids into up to ``n_ranges`` ranges with similar line counts."""
    doc_id, boundaries = F.col("doc_id"), []
    if n_ranges > 1:
        quantiles = [i / n_ranges for i in range(1, n_ranges)]
        boundaries = (
            lines.agg(F.percentile_approx(doc_id, quantiles, 1000)).first()[0] or []
        )
    filters, upper_bound_filter = [], F.lit(True)
    for boundary in sorted(set(boundaries), reverse=True):
        filters.append(upper_bound_filter & (doc_id > boundary))
        upper_bound_filter = doc_id <= boundary
    return [*filters, upper_bound_filter | doc_id.isNull()]
