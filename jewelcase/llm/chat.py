"""Render conversations for training after a minimum-cost repair of their role sequence.

A conversation too long for one task is split into slices. Each slice is solved from every entry
state, and the per-slice costs are combined to find the optimal boundary states. Each slice is then
rendered between its entry and exit states.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from io import StringIO
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jewelcase.llm import frames, role_repair
from jewelcase.llm.role_repair import (
    ALLOWED_TRANSITIONS,
    START,
    EditCosts,
    Transition,
    Step,
    find_min_cost_paths,
)
from jewelcase.operators.skew import (
    SLICE_COLUMN,
    RangeSlices,
    lookup,
    slice_by_range,
    split_hot_groups,
)
from jewelcase.scratch import materialize

# Maps alternative role names found in datasets to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "function": "tool",
}
COUNT_COLUMNS = (
    "n_turns",
    "n_messages",
    "n_merged",
    "n_relabelled",
    "n_inserted",
    "cost",
)

_MAX_BATCH_ROWS = 500
_MAX_BATCH_TEXT_SIZE = frames.BATCH_BYTES
_SLICE_KEY = ["conv_id", SLICE_COLUMN]
_TURN_ORDER = ["is_unnumbered", "turn", "role", "text_hash"]
_KEY_SCHEMA = f"conv_id bigint, {SLICE_COLUMN} int"
_TRANSITIONS_SCHEMA = (
    f"{_KEY_SCHEMA}, options array<struct<entry: string, cost: bigint, exit: string>>"
)
_BOUNDARIES_SCHEMA = f"{_KEY_SCHEMA}, entry string, exit string"
_SPANS_FIELD = (
    "spans array<struct<turn: bigint, role: string, start: bigint, end: bigint>>"
)
_RENDERED_SCHEMA = f"{_KEY_SCHEMA}, text string, roles string, {' bigint, '.join(COUNT_COLUMNS)} bigint, {_SPANS_FIELD}"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format, ChatML by default. ``joiner`` separates merged turns.

    To prevent message injection, any ``marker`` in a turn's text is replaced with ``defused``.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    marker: str = "<|im_"
    defused: str = "<| im_"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: EditCosts = EditCosts(),
) -> DataFrame:
    """Repair and render the conversations in ``conv_id, turn, role, text`` without dropping text.

    Returns one row per ``conv_id`` with the rendered ``text``, the initials of its messages'
    ``roles``, and ``n_turns, n_messages, n_merged, n_relabelled, n_inserted, cost``. For loss
    masking, ``spans`` holds each turn's offsets in the text, in code points, and its assigned
    role. The text is a single value, so it must stay below Spark's 2 GB limit.

    Roles are trimmed and matched case-insensitively; null or unknown roles are relabelled. Null
    text is treated as empty. Unnumbered turns sort last, and ties are broken by role and text hash.
    Duplicate rows count as separate turns. Turns with a null ``conv_id`` form one conversation.
    Other columns are ignored; empty input returns an empty DataFrame.
    """
    text = frames.text_or_empty()
    role_names = ROLE_ALIASES | {role: role for role in role_repair.ROLES}
    role_map = F.map_from_arrays(F.lit([*role_names]), F.lit([*role_names.values()]))
    normalized_df = turns.select(
        F.col("conv_id").cast("long"),
        F.isnull("turn").alias("is_unnumbered"),
        F.col("turn").cast("long"),
        F.try_element_at(
            role_map, F.lower(F.btrim("role", F.lit(frames.WHITE_SPACE)))
        ).alias("role"),
        F.xxhash64(text).alias("text_hash"),
        F.replace(text, F.lit(template.marker), F.lit(template.defused)).alias("text"),
    )
    steps = role_repair.build_turn_steps(costs)
    closing = role_repair.build_closing_step(costs)
    render = partial(_render, template, steps, closing)

    split = split_hot_groups(normalized_df, ["conv_id"])
    unsliced_df = split.ordinary.repartition("conv_id").withColumn(
        SLICE_COLUMN, F.lit(0)
    )
    rendered_df = _map_groups(
        unsliced_df, _SLICE_KEY, _TURN_ORDER, render, _RENDERED_SCHEMA
    ).drop(SLICE_COLUMN)
    if split.hot is None:
        return rendered_df

    slices = slice_by_range(split.hot, ["conv_id", *_TURN_ORDER], split.hot_rows)
    transitions_df = _map_groups(
        slices.apart(),
        _SLICE_KEY,
        _TURN_ORDER,
        partial(_compute_transition_costs, steps),
        _TRANSITIONS_SCHEMA,
    )
    boundaries_df = _map_groups(
        transitions_df.repartition("conv_id"),
        ["conv_id"],
        [SLICE_COLUMN],
        partial(_resolve_boundary_states, closing),
        _BOUNDARIES_SCHEMA,
    )
    with_boundaries_df = lookup(
        slices.rows, boundaries_df, _SLICE_KEY, match_nulls=True
    )
    partitioned_df = RangeSlices(with_boundaries_df, slices.count).apart()
    rendered_slices_df = _map_groups(
        partitioned_df, _SLICE_KEY, _TURN_ORDER, render, _RENDERED_SCHEMA
    )
    sorted_slices = F.sort_array(
        F.collect_list(F.struct(SLICE_COLUMN, "text", "roles", "spans"))
    )
    merged_df = (
        _shift_spans(materialize(rendered_slices_df))
        .groupBy("conv_id")
        .agg(
            *(
                F.array_join(sorted_slices[name], "").alias(name)
                for name in ("text", "roles")
            ),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            F.flatten(sorted_slices["spans"]).alias("spans"),
        )
    )
    return rendered_df.unionByName(merged_df)


def _shift_spans(slices_df: DataFrame) -> DataFrame:
    """Offset each slice's spans by the total text length of the preceding slices."""
    sizes_df = slices_df.select(*_SLICE_KEY, F.length("text").alias("size"))
    cumulative_size = F.sum("size").over(
        Window.partitionBy("conv_id").orderBy(SLICE_COLUMN)
    )
    shifts_df = sizes_df.select(
        *_SLICE_KEY, (cumulative_size - F.col("size")).alias("shift")
    )
    shift_expr = (
        "s -> struct(s.turn, s.role, s.start + shift AS start, s.end + shift AS end)"
    )
    joined_df = lookup(slices_df, shifts_df, _SLICE_KEY, match_nulls=True)
    return joined_df.withColumn("spans", F.expr(f"transform(spans, {shift_expr})"))


def _map_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    func: Callable[[list[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each sorted group. ``df`` must already be partitioned by group."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(*group_cols),
        )
        for results in _iter_batches(
            row for _, group in groups for row in func([*group])
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return frames.map_texts(
        df.sortWithinPartitions(*group_cols, *order_cols), process_partition, schema
    )


def _iter_batches(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Batch rows, flushing early at the text size limit so long chats do not fill up memory."""
    batch, text_size = [], 0
    for row in rows:
        batch.append(row)
        text_size += len(row.get("text", ""))
        if len(batch) == _MAX_BATCH_ROWS or text_size >= _MAX_BATCH_TEXT_SIZE:
            yield batch
            batch, text_size = [], 0
    if batch:
        yield batch


def _compute_transition_costs(
    steps: dict[str | None, Step], turns: list[dict]
) -> Iterator[dict]:
    """Compute a slice's minimum repair cost for each pair of entry and exit states."""
    transitions = [
        {"entry": entry_state, "cost": path.cost, "exit": path.state}
        for entry_state in ALLOWED_TRANSITIONS
        for path in find_min_cost_paths(
            entry_state, (steps[turn["role"]] for turn in turns)
        )
    ]
    yield turns[0] | {"options": transitions}


def _resolve_boundary_states(closing: Step, slices: list[dict]) -> Iterator[dict]:
    """Find each slice's boundary states on the minimum-cost path. The last has a null ``exit``."""
    steps = [{entry_state: [] for entry_state in ALLOWED_TRANSITIONS} for _ in slices]
    for step, slice_row in zip(steps, slices):
        for transition in slice_row["options"]:
            step[transition["entry"]].append(
                Transition(transition["cost"], transition["exit"], transition["exit"])
            )
    boundary_states = find_min_cost_paths(START, [*steps, closing])[0].label[
        : len(slices) - 1
    ]
    for slice_row, entry_state, exit_state in zip(
        slices, [START, *boundary_states], [*boundary_states, None]
    ):
        yield slice_row | {"entry": entry_state, "exit": exit_state}


def _render(
    template: ChatTemplate,
    steps: dict[str | None, Step],
    closing: Step,
    turns: list[dict],
) -> Iterator[dict]:
    """Render a conversation, or a slice of one.

    A message is closed only when the next one starts or the conversation ends.
    """
    state, exit_state = turns[0].get("entry", START), turns[0].get("exit")
    path_steps = [steps[turn["role"]] for turn in turns] + (
        [] if exit_state else [closing]
    )
    path = next(
        path
        for path in find_min_cost_paths(state, path_steps)
        if exit_state in (path.state, None)
    )

    buffer = StringIO(newline="")
    roles = []
    spans = []
    counts = Counter(n_turns=len(turns), cost=path.cost)
    for edit, turn in zip(path.label, [*turns, None]):
        new_roles = (
            (*edit.inserted, edit.role) if turn and not edit.merged else edit.inserted
        )
        for role in new_roles:
            buffer.write(
                template.closing * (state != START) + template.opening.format(role=role)
            )
            roles.append(role[0])
            state = role
        if turn:
            buffer.write(template.joiner * edit.merged)
            start = buffer.tell()
            spans.append(
                (turn["turn"], edit.role, start, start + buffer.write(turn["text"]))
            )
            counts["n_merged"] += edit.merged
            counts["n_relabelled"] += edit.role != turn["role"]
        counts["n_inserted"] += len(edit.inserted)
    counts["n_messages"] = len(roles)
    buffer.write("" if exit_state else template.closing)
    rendered = {"text": buffer.getvalue(), "roles": "".join(roles), "spans": spans}
    yield turns[0] | rendered | {name: counts[name] for name in COUNT_COLUMNS}
