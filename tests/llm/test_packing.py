import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from jewelcase.llm import packing, packing_plan, queries, tokens
from tests.llm.corpus import doc, documents, edge_case_documents, read_parquet_rows
from tests.support.frames import assert_same_rows, make_df


def tokenizer_file(name: str = queries.TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(
    rows: list[tuple], max_length: int, name: str = queries.TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    chunks = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), max_length)):
            chunk = ids[start : start + max_length]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def count_gapless_sequences(packed_rows: list, max_length: int) -> int:
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= max_length
    return len(end_offsets)


def test_query_packs_all_chunks_near_optimally(spark, corpus_dir):
    packed_rows = queries.packed_pieces(spark, corpus_dir).collect()
    expected = reference_chunks(read_parquet_rows(corpus_dir, "documents"), 2048)
    checksums = Counter((*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected)
    assert Counter(row[:5] for row in packed_rows) == checksums
    min_sequences = math.ceil(sum(row.length for row in packed_rows) / 2048)
    assert count_gapless_sequences(packed_rows, 2048) <= min_sequences + 2


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_encoding(spark, name, by_word):
    fragments = [*" \n\t  \x1c\x85'.,!1éİΣß😀中", "'s", "'LL", "<|endoftext|>", "word"]
    rng = random.Random(3)
    rows = [
        doc(i, "".join(rng.choices(fragments, k=40))) for i in range(500)
    ] + edge_case_documents()
    rows.append(doc(500, "the mark \x01 itself,\x01"))
    chunks_df = tokens.tokenize_and_split(
        documents(spark, rows), tokenizer_file(name), 16, by_word=by_word
    )
    assert_same_rows(chunks_df, reference_chunks(rows, 16, name))


def test_chunks_round_trip_through_packed_sequences(spark):
    rows = [doc(i, "la " * (i % 40)) for i in range(200)] + [doc(7, "same")] * 150
    packed_df = packing.pack(
        tokens.tokenize_and_split(documents(spark, rows), tokenizer_file(), 32), 32
    )
    count_gapless_sequences(packed_df.collect(), 32)
    unpacked = Counter()
    for row in packing.assemble_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        unpacked.update(
            zip(row.doc_ids, (ids.tobytes() for ids in chunks), strict=True)
        )
    assert unpacked == Counter(
        (chunk[0], chunk[4]) for chunk in reference_chunks(rows, 32)
    )


@pytest.mark.parametrize(
    "limit, typical, pieces",
    [(2048, 500, 10**9), (2048, 40, 10**5), (1031, 400, 3000), (7, 3, 500)],
)
def test_layouts_match_length_histogram(limit, typical, pieces):
    lengths = np.arange(1, limit + 1)
    weights = np.exp(-(np.log(lengths / typical) ** 2)) / lengths
    histogram = np.append(
        0, np.random.default_rng(0).multinomial(pieces, weights / weights.sum())
    )
    packed_counts = np.zeros_like(histogram)
    layouts = packing_plan.plan_layouts(histogram)
    for layout in layouts:
        assert sum(map(math.prod, layout.runs)) == limit - layout.room <= limit
        for length, repeats in layout.runs:
            packed_counts[length] += layout.count * repeats
    assert (packed_counts == histogram).all()
    best_fit_count = sum(
        layout.count for layout in packing_plan.best_fit([], histogram)
    )
    assert sum(layout.count for layout in layouts) <= 1.005 * best_fit_count


def test_pattern_packing_beats_best_fit_on_adversarial_input():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 30]] = 1000, 2000
    assert sum(layout.count for layout in packing_plan.plan_layouts(histogram)) == 1000
    assert sum(layout.count for layout in packing_plan.best_fit([], histogram)) == 1167


def test_fit_repeats_satisfies_kkt_conditions():
    patterns = np.array([*packing_plan._generate_patterns(40, 3, 40)])
    demand = np.random.default_rng(1).integers(1000, size=41)
    weights = np.arange(41) / 40
    repeats = packing_plan.fit_repeats(patterns, demand, weights)
    matrix = np.array(
        [np.bincount(pattern, minlength=41) * weights for pattern in patterns]
    )
    neg_gradient = matrix @ (demand * weights - repeats @ matrix)
    assert (
        (repeats >= 0).all()
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-4
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack(make_df(spark, [(3,), (length,)], "length bigint"), 8)


def test_preserves_extra_columns_that_collide_with_internal_names(spark):
    ddl = "length bigint, row string, lot string, count string, slot_no string, offset string"
    packed_df = packing.pack(make_df(spark, [(8, *"abcde")], ddl), 8)
    assert_same_rows(packed_df, [(8, *"abcd", 0, 0)])


def test_empty_input(spark):
    assert (
        packing.pack(queries.tokenize_documents(documents(spark, []))).collect() == []
    )
