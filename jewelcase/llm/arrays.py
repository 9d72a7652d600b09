"""Vectorised executor-side helpers for chunking Arrow batches, splitting words and hashing."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = run_starts(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
        release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, so long-lived workers do not stay at their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@dataclass(frozen=True)
class EncodedWords:
    """Flattened, dictionary-encoded words of a text batch; ``codes`` index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )


def split_words(texts: pa.Array, lower: bool = True) -> EncodedWords:
    """Split texts on ASCII whitespace, lowercasing A-Z by default. Nulls are treated as empty."""
    texts = texts.fill_null("")
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = codes != encoded.dictionary.index("").as_py()
    word_counts = sum_runs(is_word, pc.list_value_length(tokens).to_numpy())
    return EncodedWords(encoded.dictionary, codes[is_word], word_counts)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of the given lengths. Zero-length runs are allowed."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    nonempty = lengths > 0
    sums[nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][nonempty], dtype=sums.dtype
    )
    return sums


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row of equal-length integer columns using the SplitMix64 mixer."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = hashes + column.astype(np.uint64, copy=False)
        hashes += np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes ^= hashes >> np.uint64(shift)
            hashes *= np.uint64(multiplier)
        hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values with :func:`hash_rows`."""
    return hash_rows(np.lib.stride_tricks.sliding_window_view(values, window_size).T)


def list_array(values: np.ndarray, lengths: Sequence[int] | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and per-list ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
