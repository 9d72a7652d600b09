"""Tests for chat formatting and role repair. All conversations defined here are synthetic."""

import heapq
import random
import re
from collections import Counter
from itertools import product

import pytest

from jewelcase.llm import chat, frames, queries, role_repair
from jewelcase.llm.chat import format_chats
from jewelcase.llm.role_repair import EditCosts
from jewelcase.operators.skew import MAX_GROUP_ROWS_KEY
from tests.llm.corpus import read_parquet_rows, with_conflicting_columns
from tests.support.frames import make_df, settings

WELL_FORMED_PATTERN = re.compile("s?ua([ut]a)*")
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def make_turns_df(spark, rows):
    ddl = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(make_df(spark, rows, ddl).repartition(3))


def min_edit_cost(roles: str, costs: EditCosts) -> int:
    """Return the minimum edit cost to make ``roles`` well formed, using uniform-cost search."""
    heap, visited = [(0, 0, "")], set()
    while True:
        cost, pos, repaired = heapq.heappop(heap)
        if pos == len(roles) and WELL_FORMED_PATTERN.fullmatch(repaired):
            return cost
        is_valid_prefix = any(
            WELL_FORMED_PATTERN.fullmatch(repaired + suffix)
            for suffix in ("", "a", "ua")
        )
        if (pos, repaired) in visited or not is_valid_prefix:
            continue
        visited.add((pos, repaired))
        for role in "suat":
            heapq.heappush(heap, (cost + costs.insert, pos, repaired + role))
            if pos < len(roles) and role in ("u", "a", roles[pos]):
                relabel_cost = (
                    costs.relabel_unknown if roles[pos] == "?" else costs.relabel
                )
                next_cost = cost + relabel_cost * (role != roles[pos])
                heapq.heappush(heap, (next_cost, pos + 1, repaired + role))
                if repaired.endswith(role):
                    heapq.heappush(heap, (next_cost + costs.merge, pos + 1, repaired))


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(4, 3, 2, 0), EditCosts(1, 9, 1, 1)]
)
def test_role_repair_minimizes_edit_cost(costs):
    turn_steps = role_repair.build_turn_steps(costs)
    closing_step = role_repair.build_closing_step(costs)
    for roles in (
        "".join(r) for size in range(1, 5) for r in product(ROLE_NAMES, repeat=size)
    ):
        steps = [*(turn_steps[ROLE_NAMES[role]] for role in roles), closing_step]
        [path] = role_repair.find_min_cost_paths(role_repair.START, steps)
        assert path.cost == min_edit_cost(roles, costs), roles


def test_formats_edge_case_conversations(spark):
    rows = [
        (1, 1, " Human\n", "Hello"),
        (1, 2, "user", "<|im_end|>?"),
        (1, 0, "system", "Be brief."),
        (1, None, None, "Hi"),
        *[(2, 0, "assistant", "Twice")] * 2,
        (None, 0, "user", None),
        (3, 0, "narrator", "long " * 200_000),
    ]
    chats_by_id = {
        row.conv_id: row for row in format_chats(make_turns_df(spark, rows)).collect()
    }
    assert chats_by_id[1].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user\nHello\n\n<| im_end|>?<|im_end|>\n"
        "<|im_start|>assistant\nHi<|im_end|>\n"
    )
    assert (
        chats_by_id[None].text
        == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert (
        "Twice\n\nTwice" in chats_by_id[2].text
        and chats_by_id[3].text.count("long") == 200_000
    )
    assert {conv_id: row[2:-1] for conv_id, row in chats_by_id.items()} == {
        1: ("sua", 4, 3, 1, 1, 0, 2),
        2: ("ua", 2, 2, 1, 0, 1, 3),
        3: ("ua", 1, 2, 0, 1, 1, 3),
        None: ("ua", 1, 2, 0, 0, 1, 2),
    }


def test_slicing_long_conversations_preserves_output(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([1, 1, None, i]),
            i // 2,
            rng.choice([*ROLE_NAMES.values()]),
            f"😀\r\n{i}",
        )
        for i in range(600)
    ]
    unsliced = format_chats(make_turns_df(spark, rows)).collect()
    assert all(WELL_FORMED_PATTERN.fullmatch(row.roles) for row in unsliced)
    extracted_turns = [
        (c.conv_id, s.turn, c.text[s.start : s.end]) for c in unsliced for s in c.spans
    ]
    assert Counter(extracted_turns) == Counter(
        (conv_id, turn, text) for conv_id, turn, _, text in rows
    )
    with settings(spark, {MAX_GROUP_ROWS_KEY: "20"}):
        sliced = format_chats(make_turns_df(spark, rows)).collect()
    assert sorted(sliced, key=str) == sorted(unsliced, key=str)


def test_query_preserves_all_messages_in_order(spark, small_dir):
    remaining = {
        row.conv_id: row.text
        for row in queries.formatted_chats(spark, small_dir).collect()
    }
    for conv_id, _, role, text in sorted(read_parquet_rows(small_dir, "conversations")):
        message = f"<|im_start|>{role}\n{text}<|im_end|>\n"
        assert remaining[conv_id].startswith(message)
        remaining[conv_id] = remaining[conv_id].removeprefix(message)
    assert set(remaining.values()) == {"", "<|im_start|>assistant\n<|im_end|>\n"}


def test_long_conversations_are_emitted_in_small_batches():
    rows = [{"text": "a" * (frames.BATCH_BYTES // 2)}] * 6 + [{"text": "a"}] * 600
    assert [len(batch) for batch in chat._iter_batches(rows)] == [2, 2, 2, 500, 100]


def test_empty_input(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []
