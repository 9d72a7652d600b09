"""Lookup tables from 64-bit hashes to a few counts, stored as sorted arrays for memory mapping.

A table is sharded by the high 32 bits of the hash, with one Arrow file per shard. Within a shard, a
directory indexed by the same bits points to a bucket of about eight sorted entries. An entry's
position implies its leading bits, so only the low 32 bits are stored; keys collide about once in
500 million lookups. Most entries share the same few counts, so counts are dictionary-encoded.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from jewelcase.llm.arrays import hash_rows, list_array, lengths_to_offsets, run_starts
from jewelcase.sources.folders import resolve_task_file_system

BUCKET_ENTRIES = 8
_HALF_BITS = np.uint64(32)
_LOW_MASK = np.uint64(0xFFFFFFFF)


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each key. The mapping preserves key order."""
    return ((keys >> _HALF_BITS) * np.uint64(num_shards) >> _HALF_BITS).astype(np.int32)


@dataclass(frozen=True)
class HashTable:
    """A table of ``width`` counts per key. ``whole_keys`` avoids collisions from truncated keys."""

    name: str
    shards: int
    width: int
    whole_keys: bool = False

    def file_name(self, shard: int) -> str:
        return f"{self.name}-{shard:06d}.arrow"

    def write(
        self, folder: str, shard: int, keys: np.ndarray, counts: Sequence[np.ndarray]
    ) -> None:
        """Write a shard from ascending keys. The write is atomic, so task retries are safe."""
        num_buckets = len(keys) // BUCKET_ENTRIES + 1
        bucket_sizes = np.bincount(
            _get_bucket_ids(keys, self.shards, num_buckets), minlength=num_buckets
        )
        encoded = pa.array(hash_rows(counts)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        row_by_code = np.zeros(len(encoded.dictionary), np.int64)
        row_by_code[codes] = np.arange(len(codes))
        columns = {
            "directory": downcast_unsigned(lengths_to_offsets(bucket_sizes)),
            "keys": keys if self.whole_keys else keys.astype(np.uint32),
            "codes": downcast_unsigned(codes),
            "counts": downcast_unsigned(
                np.column_stack([column[row_by_code] for column in counts]).ravel()
            ),
        }
        batch = pa.record_batch(
            {name: list_array(v, [len(v)]) for name, v in columns.items()}
        )

        fs, path = resolve_task_file_system(folder)
        tmp_path = f"{path}/_{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(tmp_path, f"{path}/{self.file_name(shard)}")


class MemoryMappedTable:
    """A table in a mounted folder. Shards are memory-mapped lazily; processes share their pages."""

    def __init__(self, table: HashTable, folder: str):
        self._table, self._folder = table, folder
        self._shards: dict[int, list[np.ndarray]] = {}

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return one row of counts per key, with zeros for missing keys."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.zeros((len(unique_keys), self._table.width), np.int64)
        shard_ids = get_shard_ids(unique_keys, self._table.shards)
        starts = run_starts(shard_ids)
        for start, end in zip(starts, [*starts[1:], len(unique_keys)]):
            self._probe(
                int(shard_ids[start]), unique_keys[start:end], counts[start:end]
            )
        return counts.take(inverse, axis=0)

    def _probe(self, shard: int, keys: np.ndarray, out: np.ndarray) -> None:
        directory, stored_keys, codes, counts = self._mapped(shard)
        bucket_ids = _get_bucket_ids(keys, self._table.shards, len(directory) - 1)
        cursors = directory[bucket_ids].astype(np.int64)
        bucket_ends = directory[bucket_ids + 1].astype(np.int64)
        pending = np.flatnonzero(cursors < bucket_ends)
        window_size = min(2 * BUCKET_ENTRIES, len(stored_keys))
        while len(pending):
            # One window of entries per key covers nearly every bucket in the first iteration.
            window_starts = np.minimum(cursors[pending], len(stored_keys) - window_size)
            windows = np.lib.stride_tricks.sliding_window_view(
                stored_keys, window_size
            )[window_starts]
            matches = np.flatnonzero(
                windows == keys[pending, None].astype(stored_keys.dtype)
            )
            hits = pending[matches // window_size]
            entries = window_starts[matches // window_size] + matches % window_size
            in_bucket = (entries >= cursors[hits]) & (entries < bucket_ends[hits])
            out[hits[in_bucket]] = counts.reshape(-1, self._table.width)[
                codes[entries[in_bucket]]
            ]
            cursors[pending] += window_size
            pending = pending[cursors[pending] < bucket_ends[pending]]

    def _mapped(self, shard: int) -> list[np.ndarray]:
        if shard not in self._shards:
            with pa.memory_map(
                f"{self._folder}/{self._table.file_name(shard)}"
            ) as source:
                batch = pa.ipc.open_file(source).get_batch(0)
            self._shards[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._shards[shard]


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def _get_bucket_ids(keys: np.ndarray, num_shards: int, num_buckets: int) -> np.ndarray:
    shard_offsets = (keys >> _HALF_BITS) * np.uint64(num_shards) & _LOW_MASK
    return (shard_offsets * np.uint64(num_buckets) >> _HALF_BITS).astype(np.int64)
