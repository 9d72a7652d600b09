"""Count a corpus's words and n-grams in Spark, and store them as sorted hash arrays.

Words are counted first and assigned ids by frequency. The highest-order n-grams are counted next,
and each lower order is derived from the one above it with one shuffle on the n-gram hash. Map-side
aggregation prevents frequent n-grams or contexts from skewing a shard. Counts are shuffled in
blocks, one per shard. When there are a few large blocks, each is compressed to a few bytes per
n-gram. When there are many small blocks, they are sliced from one array of uncompressed rows,
because one call per block would make the cost quadratic in the corpus size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.llm import arrays, frames
from jewelcase.llm.hash_arrays import (
    HashTable,
    MemoryMappedTable,
    downcast_unsigned,
    get_shard_ids,
)
from jewelcase.llm.model_folder import ModelFolder

START_ID, FIRST_WORD_ID = 1, 2
END_HASH = np.uint64(xxhash.xxh3_64_intdigest(b""))
TEXT_BYTES_PER_NEW_WORD = 64
# Values stored per n-gram: its count and, for its use as a context, the sum of its successors'
# counts and the number of successors with a count of 1, 2, and 3 or more.
WIDTH = 5
MAX_COMPRESSED_BLOCKS = 1000
# A message contains either a block of counts or summary statistics (tally). Uncompressed blocks
# also have a layout, which gives the byte width of each column.
_MESSAGES = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.binary(),
        "layout": pa.binary(),
        "order": pa.int32(),
        "tally": pa.list_(pa.int64()),
    }
)
_MESSAGES_DDL = "shard int, block binary, layout binary, order int, tally array<bigint>"


@dataclass(frozen=True)
class CountStats:
    """A table's total count, number of nonzero entries, and counts of counts for 1 through 4."""

    total: int
    distinct: int
    n1: int
    n2: int
    n3: int
    n4: int


def count_words(
    texts: DataFrame, folder: ModelFolder, name: str, shard_entries: int
) -> tuple[HashTable, CountStats]:
    """Store each word's count and id. The end-of-text token counts as a word; id 0 is reserved."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = _shards(texts, total_bytes / TEXT_BYTES_PER_NEW_WORD / shard_entries)
    table = HashTable(f"{name}-words", shards, 2, whole_keys=True)
    messages = frames.map_texts(
        texts, partial(_emit_word_counts, shards, shard_entries), _MESSAGES_DDL
    )
    write_shard = partial(_write_word_shard, table, folder.uri, shard_entries)
    return (
        table,
        _tallies(
            _partition_by_shard(messages, shards).mapInArrow(write_shard, _MESSAGES_DDL)
        )[0],
    )


def count_ngrams(
    texts: DataFrame,
    folder: ModelFolder,
    name: str,
    words: HashTable,
    n_tokens: int,
    order: int,
    shard_entries: int,
) -> list[tuple[HashTable, CountStats]]:
    """Count and store the n-grams of each order from 1 to ``order``.

    Lower orders use Kneser-Ney continuation counts: the number of distinct preceding words.
    """
    shards = _shards(texts, n_tokens / shard_entries)
    tables = {n: HashTable(f"{name}-{n}-grams", shards, WIDTH) for n in range(1, order)}
    tables[order] = HashTable(f"{name}-{order}-grams", shards, 1)
    emit_counts = partial(_emit_ngram_counts, folder, words, order, shards)
    messages = frames.map_texts(texts, emit_counts, _MESSAGES_DDL)
    for n in range(order, 0, -1):
        write_shard = partial(
            _write_ngram_shard, tables[n], folder.uri, n, shard_entries
        )
        messages = _partition_by_shard(messages, shards).mapInArrow(
            write_shard, _MESSAGES_DDL
        )
    stats_by_order = _tallies(messages)
    return [(table, stats_by_order[n]) for n, table in tables.items()]


def encode(
    texts: pa.Array, words: MemoryMappedTable, order: int
) -> tuple[np.ndarray, ...]:
    """Encode texts as word ids, each padded with ``order - 1`` start tokens and one end token.

    Also returns the corpus frequency of each non-start token and the token count of each text.
    """
    hashes, codes, lengths = _tokenize(texts)
    counts, ids = words.lookup(arrays.hash_rows([hashes])).T
    starts = np.repeat(arrays.lengths_to_offsets(lengths)[:-1], order - 1)
    return (
        np.insert(downcast_unsigned(ids)[codes], starts, START_ID),
        counts[codes],
        lengths,
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct token hashes, each token's index into them, and the token count per text."""
    words = arrays.split_words(texts)
    codes = np.insert(words.codes, np.cumsum(words.per_text), len(words.distinct))
    return np.append(words.distinct_hashes(), END_HASH), codes, words.per_text + 1


def _shards(texts: DataFrame, min_shards: float) -> int:
    return max(
        math.ceil(min_shards), texts.sparkSession.sparkContext.defaultParallelism
    )


def _partition_by_shard(messages: DataFrame, shards: int) -> DataFrame:
    """Create one partition per shard, each with a placeholder so that empty shards are written."""
    placeholders = messages.sparkSession.range(shards, numPartitions=1).selectExpr(
        "int(id) AS shard"
    )
    return messages.unionByName(placeholders, allowMissingColumns=True).repartitionById(
        shards, "shard"
    )


def _tallies(messages: DataFrame) -> dict[int, CountStats]:
    sums = [F.sum(F.col("tally")[i]) for i in range(len(fields(CountStats)))]
    return {
        order: CountStats(*values)
        for order, *values in messages.groupBy("order").agg(*sums).collect()
    }


def _emit_word_counts(
    shards: int, limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[_Counts] = []
    for chunk in arrays.text_chunks(batches):
        hashes, codes, _ = _tokenize(chunk["text"])
        counts = np.bincount(codes, minlength=len(hashes))
        buffer.append(_Counts(1, [hashes[counts > 0], counts[counts > 0]]))
        if sum(map(len, buffer)) > limit:
            yield _Counts.joined(buffer).messages(shards)
            buffer = []
    if buffer:
        yield _Counts.joined(buffer).messages(shards)


def _write_word_shard(
    table: HashTable, folder: str, limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard, keys, aggregated, _ = _reduce_messages(batches, 1, 1, limit)
    counts = aggregated.columns[1]
    # Words are randomly distributed across shards, so interleaving the per-shard frequency ranks
    # gives frequent words small ids.
    ids = np.empty(len(keys), np.uint64)
    ids[counts.argsort(kind="stable")[::-1]] = np.arange(len(keys)) * table.shards
    table.write(folder, shard, keys, [counts, ids + np.uint64(shard + FIRST_WORD_ID)])
    yield pa.RecordBatch.from_pylist(
        [_build_stats_message(shard, 0, counts)], _MESSAGES
    )


def _emit_ngram_counts(
    folder: ModelFolder,
    words: HashTable,
    order: int,
    shards: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary = folder.mapped(words)
    for chunk in arrays.text_chunks(batches, 2 * arrays.CHUNK_BYTES):
        ids = encode(chunk["text"], vocabulary, order)[0]
        ends = np.flatnonzero(ids != START_ID)
        ngrams = [ids[ends - lag] for lag in reversed(range(order))]
        yield _Counts(order, [*ngrams, np.ones(len(ends), np.uint8)]).messages(shards)


def _write_ngram_shard(
    table: HashTable,
    folder: str,
    order: int,
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one shard, then emit its statistics and the lower-order suffix and context counts."""
    shard, keys, aggregated, stats = _reduce_messages(
        batches, order, table.width, limit
    )
    ngrams, counts = aggregated.columns[:order], aggregated.columns[order]
    table.write(folder, shard, keys, aggregated.columns[order:])
    yield pa.RecordBatch.from_pylist(
        [*stats, _build_stats_message(shard, order, counts)], _MESSAGES
    )

    if order > 1:
        ngrams, counts = [column[counts > 0] for column in ngrams], counts[counts > 0]
        zeros = np.zeros(len(counts), np.uint8)
        ones = np.ones(len(counts), np.uint8)
        suffixes = [*ngrams[1:], ones, zeros, zeros, zeros, zeros]
        contexts = [*ngrams[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
        yield _Counts(order - 1, suffixes).messages(table.shards)
        yield _Counts(order - 1, contexts).messages(table.shards)


def _build_stats_message(shard: int, order: int, counts: np.ndarray) -> dict:
    stats = [
        np.count_nonzero(counts),
        *(np.count_nonzero(counts == n) for n in (1, 2, 3, 4)),
    ]
    return {"shard": shard, "order": order, "tally": [int(counts.sum()), *stats]}


def _reduce_messages(
    batches: Iterable[pa.RecordBatch], order: int, width: int, limit: int
) -> tuple[int, np.ndarray, "_Counts", list[dict]]:
    """Return a task's shard id, keys, aggregated counts and pass-through statistics messages."""
    buffer = [_Counts(order, [np.zeros(0, np.uint8)] * (order + width))]
    stats = []
    pending_rows = 0
    for batch in filter(len, batches):
        shard = batch["shard"][0].as_py()
        stats += batch.filter(batch["tally"].is_valid()).to_pylist()
        for counts in _decode_messages(batch, order, width):
            buffer.append(counts)
            pending_rows += len(counts)
            if pending_rows > max(2 * limit, len(buffer[0])):
                buffer = [_Counts.joined(buffer).summed()[1]]
                pending_rows = 0
    return shard, *_Counts.joined(buffer).summed(), stats


def _decode_messages(
    messages: pa.RecordBatch, order: int, width: int
) -> Iterator["_Counts"]:
    """Decode compressed blocks individually and uncompressed blocks in groups by layout."""
    blocks = messages["block"]
    layouts = messages["layout"]
    for block in blocks.filter(layouts.is_null()).drop_null():
        yield _Counts.unpacked(order, width, block.as_py())
    for layout in layouts.drop_null().unique():
        matching_blocks = blocks.filter(pc.equal(layouts, layout)).to_numpy(
            zero_copy_only=False
        )
        rows = np.frombuffer(b"".join(matching_blocks), _row_type(layout.as_py()))
        yield _Counts(order, [rows[name] for name in rows.dtype.names])


@dataclass(frozen=True)
class _Counts:
    """A columnar integer table: the first ``order`` columns are the key and the rest are counts."""

    order: int
    columns: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.columns[0])

    @staticmethod
    def joined(parts: list["_Counts"]) -> "_Counts":
        columns = zip(*(part.columns for part in parts))
        return _Counts(parts[0].order, [np.concatenate(column) for column in columns])

    def summed(self) -> tuple[np.ndarray, "_Counts"]:
        """Sum counts by key, returning the key hashes in ascending order and one row per key."""
        keys = arrays.hash_rows(self.columns[: self.order])
        sort_indices = keys.argsort()
        starts = arrays.run_starts(keys[sort_indices])
        first_rows = sort_indices[starts]
        ends = np.roll(starts, -1) - 1
        key_columns = [column[first_rows] for column in self.columns[: self.order]]
        sums = [
            (
                downcast_unsigned(
                    np.diff(
                        column[sort_indices].cumsum(dtype=np.int64)[ends], prepend=0
                    )
                )
                if column.any()
                else column[: len(starts)]
            )
            for column in self.columns[self.order :]
        ]
        return keys[first_rows], _Counts(self.order, key_columns + sums)

    def messages(self, shards: int) -> pa.RecordBatch:
        """Aggregate the rows and serialize them into one block per shard."""
        keys, aggregated = self.summed()
        shard_ids = get_shard_ids(keys, shards)
        starts = arrays.run_starts(shard_ids)
        if len(starts) > MAX_COMPRESSED_BLOCKS:
            return _build_uncompressed_messages(
                aggregated.columns, starts, shard_ids[starts]
            )
        messages = [
            {
                "shard": shard_ids[start],
                "block": _packed([c[start:end] for c in aggregated.columns]),
            }
            for start, end in zip(starts, [*starts[1:], len(keys)])
        ]
        return pa.RecordBatch.from_pylist(messages, _MESSAGES)

    @staticmethod
    def unpacked(order: int, width: int, block: bytes) -> "_Counts":
        sizes = list(block[: order + width])
        payload = block[order + width :]
        planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
            sum(sizes), -1
        )
        columns = [
            planes[start : start + size].T.copy().view(f"u{size}").ravel()
            for start, size in zip(arrays.lengths_to_offsets(sizes), sizes)
        ]
        return _Counts(order, [columns[0].cumsum(dtype=columns[0].dtype), *columns[1:]])


def _row_type(layout: bytes) -> np.dtype:
    return np.dtype([("", f"<u{size}") for size in layout])


def _build_uncompressed_messages(
    columns: list[np.ndarray], starts: np.ndarray, shards: np.ndarray
) -> pa.RecordBatch:
    """Serialize columns into a row-major array, sliced at ``starts`` into one block per shard."""
    layout = bytes(column.itemsize for column in columns)
    n_blocks = len(starts)
    rows = np.rec.fromarrays(columns, _row_type(layout))
    offsets = (np.append(starts, len(rows)) * rows.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())]
    messages = {
        "shard": shards,
        "block": pa.Array.from_buffers(pa.binary(), n_blocks, buffers),
        "layout": pa.repeat(layout, n_blocks),
        "order": pa.nulls(n_blocks),
        "tally": pa.nulls(n_blocks),
    }
    return pa.record_batch(messages, _MESSAGES)


def _packed(columns: list[np.ndarray]) -> bytes:
    """Sort rows by the first column, delta-encode that column, and compress by byte plane."""
    sort_indices = columns[0].argsort()
    columns = [column[sort_indices] for column in columns]
    columns[0][1:] = np.diff(columns[0])
    total_bytes = sum(column.nbytes for column in columns)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(total_bytes)
    parts = [bytes(column.itemsize for column in columns)]
    for column in columns:
        for plane in column.view(np.uint8).reshape(len(column), -1).T:
            parts.append(compressor.compress(plane.tobytes()))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])
