"""Pack document pieces into as few training sequences as possible without splitting them further.

Only the length histogram is collected to the driver. The resulting plan is a table of *slots*, each
reserving a position in a group of identically laid out sequences for a fixed number of pieces of
one length. Pieces are sorted by length, numbered, and assigned to slots in order by arithmetic on
their row numbers. Token ids are excluded from the sort.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.llm import frames
from jewelcase.llm.packing_plan import Layout, plan_layouts
from jewelcase.operators.ordered import number_rows
from jewelcase.operators.skew import broadcast_if_small
from jewelcase.scratch import materialize_as_table

_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("slot_no", "first_piece", "first_sequence", "count", "first_offset"),
        pa.int64(),
    )
)


def pack(pieces: DataFrame, max_tokens: int = 2048, depth: int = 3) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and a contiguous ``offset`` by its ``length``.

    Existing columns with these two names are replaced; all others are preserved. Patterns contain
    up to ``depth`` pieces; see :func:`plan_layouts`. Pieces of equal length are ordered by row
    hash, so the result is deterministic. Duplicate rows are packed separately, and empty input
    produces empty output. Raises ``ValueError`` if a length is null or not between 1 and
    ``max_tokens``.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length"
    )
    rows = materialize_as_table(
        rows.withColumns(
            {"lot": F.xxhash64("row"), "row_no": F.monotonically_increasing_id()}
        )
    )
    slots = _build_slot_table(
        plan_layouts(_compute_length_histogram(rows, max_tokens), depth)
    )

    sort_keys = ["length", "lot", "row_no"]
    numbered = number_rows(rows.select(*sort_keys), sort_keys, "piece_no")
    slot_no = frames.bucketize(
        F.col("piece_no"), slots["first_piece"].to_pylist(), "bigint"
    )
    # Safe to broadcast: there are only a few slots per possible length, regardless of piece count.
    slots_df = F.broadcast(pieces.sparkSession.createDataFrame(slots))
    with_slots = numbered.withColumn("slot_no", slot_no).join(
        slots_df, "slot_no", "left"
    )
    assignments = with_slots.selectExpr(
        "row_no",
        "first_sequence + (piece_no - first_piece) % count AS sequence_id",
        "first_offset + (piece_no - first_piece) div count * length AS offset",
    )
    packed = rows.join(broadcast_if_small(materialize_as_table(assignments)), "row_no")
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed token pieces into one row per sequence.

    Returns ``sequence_id``, its token ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces,
    which a trainer needs to mask attention across piece boundaries.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def _compute_length_histogram(rows: DataFrame, max_tokens: int) -> np.ndarray:
    length_or_zero = F.when(
        F.col("length").between(1, max_tokens), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(max_tokens + 1, np.int64)
    for length, count in rows.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {max_tokens}."
        )
    return histogram


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Build a table of all layouts' slots, sorted by length, with their first piece numbers."""
    placements, first_sequence = [], 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.runs:
            placements.append((length, first_sequence, layout.count, offset, repeats))
            offset += length * repeats
        first_sequence += layout.count

    slots, first_piece = [], 1
    for slot_no, (_, first_sequence, count, offset, repeats) in enumerate(
        sorted(placements), 1
    ):
        slots.append(
            dict(
                zip(
                    _SLOTS_SCHEMA.names,
                    (slot_no, first_piece, first_sequence, count, offset),
                )
            )
        )
        first_piece += count * repeats
    return pa.Table.from_pylist(slots, _SLOTS_SCHEMA)
