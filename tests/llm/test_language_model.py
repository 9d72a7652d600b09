import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from jewelcase.llm import language_model, model_folder, ngram_counts, queries
from jewelcase.llm.hash_arrays import HashTable, MemoryMappedTable, get_shard_ids
from tests.llm.corpus import (
    doc,
    documents,
    ascii_lower,
    edge_case_documents,
    generate_text,
    read_parquet_rows,
    split_words,
)

START, END = " start", " end"


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text or "")), END]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(count_freqs[k] for k in (1, 2, 3, 4)):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                fitted = [
                    k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *fitted] if min(fitted) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(word_counts.values()),
                sum(self.taken(context, c) for c in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[i:] for i in range(self.order))))

    def taken(self, context: tuple, count: int) -> float:
        return self.discounts[len(context) + 1][min(count, 3)]

    def chance(self, context: tuple, word: str) -> float:
        lower_order_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.words) + 1)
        )
        if context not in self.masses:
            return lower_order_prob
        (total, discount_mass), count = self.masses[context], self.followers[
            context
        ].get(word, 0)
        return (
            count - self.taken(context, count) + discount_mass * lower_order_prob
        ) / total

    def figures(self, text: str | None) -> tuple:
        counts = [self.words[token] for token in tokenize(text)]
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        return (
            len(counts),
            sum(count > 0 for count in counts),
            sum(math.log10((count + 0.5) / smoothed_total) for count in counts),
            sum(
                math.log10(self.chance(ngram[:-1], ngram[-1]))
                for ngram in self.grams(text)
            ),
        )


def assert_scores(actual, rows: list[tuple], reference: ReferenceKneserNey) -> None:
    expected = sorted((str(row[0]), *reference.figures(row[1])) for row in rows)
    for actual_row, expected_row in zip(
        sorted((str(r[0]), *r[1:5]) for r in actual), expected, strict=True
    ):
        assert actual_row == pytest.approx(expected_row)


def test_query_matches_reference_model(spark, corpus_dir):
    rows = read_parquet_rows(corpus_dir, "documents")
    held_out_ids = {
        r[0]
        for r in rows
        if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 1
    }
    reference = ReferenceKneserNey(
        [row[1] for row in rows if row[0] not in held_out_ids], 3
    )
    actual = queries.language_scores(spark, corpus_dir).collect()
    assert all(row.held_out == (row.doc_id in held_out_ids) for row in actual)
    assert {row.train_tokens for row in actual} == {reference.words.total()}
    scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in actual
    ]
    assert_scores(scores, rows, reference)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0

    for context in [
        (START, START),
        ("of", "the"),
        ("unheard", "the"),
        ("the", "unheard"),
    ]:
        assert sum(
            reference.chance(context, w) for w in [*reference.words, " unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_ngram_orders_with_small_shards_and_skewed_counts(spark, tmp_path, order):
    rows = [doc(i, generate_text(i % 40, 30) + " of the" * 15) for i in range(60)]
    model_dir = str(tmp_path / "my model")
    language_model.train(documents(spark, rows), model_dir, order, shard_entries=300)
    eval_rows = rows[:5] + edge_case_documents()
    scores_df = language_model.score(
        documents(spark, eval_rows), language_model.load(spark, model_dir)
    )
    assert_scores(
        scores_df.collect(),
        eval_rows,
        ReferenceKneserNey([row[1] for row in rows], order),
    )


def test_uncompressed_blocks_produce_same_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_counts, "MAX_COMPRESSED_BLOCKS", 0)
    monkeypatch.setattr(ngram_counts, "_packed", None)
    rows = [doc(i, generate_text(i % 40, 30) + " of the" * 15) for i in range(60)]
    model = language_model.train(documents(spark, rows), str(tmp_path))
    actual = language_model.score(documents(spark, rows), model).collect()
    assert_scores(actual, rows, ReferenceKneserNey([row[1] for row in rows], 3))


def test_unmounted_model_dir_is_fetched_by_spark(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(model_folder, "mounted_path", {}.get)
    rows = [doc(i, generate_text(i, 30)) for i in range(10)]
    model = language_model.train(documents(spark, rows), str(tmp_path), 2)
    actual = language_model.score(documents(spark, rows), model).collect()
    assert_scores(actual, rows, ReferenceKneserNey([row[1] for row in rows], 2))


def test_handles_empty_input_and_rejects_model_overwrite(spark, tmp_path):
    model = language_model.train(documents(spark, []), str(tmp_path))
    assert language_model.score(documents(spark, []), model).collect() == []
    [row] = language_model.score(documents(spark, [doc(1, "a b")]), model).collect()
    assert tuple(row) == (1, 3, 0, 0.0, 0.0, 1.0)
    with pytest.raises(FileExistsError):
        language_model.train(documents(spark, []), str(tmp_path))


@pytest.mark.parametrize(
    "shards, layouts", [(7, 0), (3 * ngram_counts.MAX_COMPRESSED_BLOCKS, 2)]
)
def test_counts_are_preserved_and_routed_for_any_shard_count(spark, shards, layouts):
    rng = np.random.default_rng(0)
    expected = Counter()
    batches = []
    for dtype, vocab_size in [(np.uint8, 200), (np.uint32, 70_000)]:
        columns = [
            rng.integers(1, high, 9000, dtype) for high in (vocab_size, 200, vocab_size)
        ]
        for first_id, second_id, count in zip(*(column.tolist() for column in columns)):
            expected[first_id, second_id] += count
        batches.append(ngram_counts._Counts(2, columns).messages(shards))
    messages = (
        spark.createDataFrame(pa.Table.from_batches(batches)).repartition(3).toArrow()
    )
    assert len(messages["layout"].drop_null().unique()) == layouts

    aggregated = ngram_counts._reduce_messages(messages.to_batches(), 2, 1, 1000)[2]
    first_ids, second_ids, counts = (column.tolist() for column in aggregated.columns)
    assert dict(zip(zip(first_ids, second_ids), counts)) == expected
    for message in messages.to_batches(1)[:50]:
        shard, keys, *_ = ngram_counts._reduce_messages([message], 2, 1, 1000)
        assert set(get_shard_ids(keys, shards)) == {shard}


def test_hash_table_round_trip(tmp_path):
    rng = np.random.default_rng(0)
    keys = np.sort(rng.integers(2**64, size=50_000, dtype=np.uint64))
    counts = rng.zipf(1.3, size=(2, len(keys)))
    table = HashTable("test", 7, 2)
    for shard in range(table.shards):
        shard_mask = get_shard_ids(keys, table.shards) == shard
        table.write(f"file:{tmp_path}", shard, keys[shard_mask], counts[:, shard_mask])
    mapped_table = MemoryMappedTable(table, str(tmp_path))
    assert (mapped_table.lookup(keys[::-1]) == counts.T[::-1]).all()
    assert not mapped_table.lookup(keys + np.uint64(1)).any()
