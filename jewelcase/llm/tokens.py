"""Turn documents into token ids, cut into pieces that fit a training sequence."""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jewelcase.llm import arrays, frames

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 16 << 20
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_WORD_BATCH_SIZE = 1000
_WORD_SEPARATOR = "\x01"
# Latin and Cyrillic letters, none of which is normalised differently beside another.
_LETTERS = [*filter(str.isalpha, map(chr, [*range(0x250), *range(0x400, 0x500)]))]
_PROBE_TEXT = " Low tide,\tÉBBING  slowly.\nIt's 42... Größe?! Отлив"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Encode every whole text of ``doc_id, text``, add ``end_id``, and cut after ``max_tokens``.

    Returns for each piece ``doc_id``, its number ``piece`` from 0, the ``start`` and ``length`` in
    the document's ids, and the ``ids`` as little-endian unsigned 32-bit numbers. Set ``by_word``
    for a tokenizer that lower-cases, drops white space and parts letters from punctuation: each
    distinct word is then encoded only once, which gives the same ids many times faster.

    A null or empty text is one piece that holds ``end_id``. A null id is returned as it is, and a
    repeated row is a document of its own. Other columns are ignored; no rows give no rows.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shipped = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    texts = docs.select(
        F.col("doc_id").cast("long"), frames.text_or_empty().alias("text")
    )
    return frames.map_texts(
        texts,
        partial(_tokenize_batches, shipped, max_tokens, end_id, by_word),
        _PIECES_SCHEMA,
    )


def _load_encoder(definition: str, by_word: bool) -> Callable:
    # A task has one core, and the tokenizer would start a thread for each of the machine's.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _WordEncoder(tokenizer) if by_word else partial(_encode, tokenizer)


def _tokenize_batches(
    shipped: Broadcast,
    max_tokens: int,
    end_id: int,
    by_word: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # A worker keeps a broadcast value from task to task, and with it the words that it has met.
    if "encode" not in shipped.value:
        shipped.value["encode"] = _load_encoder(shipped.value["definition"], by_word)
    encode = shipped.value["encode"]
    for chunk in arrays.text_chunks(batches):
        ids, counts = encode(chunk["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        counts = counts + 1
        per_doc = -(-counts // max_tokens)
        docs = np.repeat(np.arange(len(chunk)), per_doc)
        pieces = np.arange(len(docs)) - arrays.lengths_to_offsets(per_doc)[docs]
        lengths = np.minimum(counts[docs] - pieces * max_tokens, max_tokens)
        bounds = (arrays.lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(docs),
                "piece": pieces.astype(np.int32),
                "start": pieces * max_tokens,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(docs), buffers),
            }
        )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after another, and how many each text has."""
    ids = [
        np.array(tokenizer.encode(t, add_special_tokens=False).ids, TOKEN_ID_DTYPE)
        for t in texts.tolist()
    ]
    return np.concatenate(ids), np.array([*map(len, ids)])


def _encode_by_word(
    texts: pa.Array, ids_of: Callable[[pa.Array], pa.ListArray]
) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`_encode` gives, put together from the ids of each distinct word."""
    words = arrays.split_words(texts, lower=False)
    ids = ids_of(words.distinct).take(words.codes)
    return ids.flatten().to_numpy(), arrays.sum_runs(
        ids.value_lengths().to_numpy(), words.per_text
    )


class _WordEncoder:
    """Encodes texts word by word, and remembers the ids of the first words that it meets.

    Normalising and splitting take most of a tokenizer's time. So it is asked once how it spells
    each letter, and a word of nothing but letters then goes straight to its model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._spellings = {
            ord(letter): parts[0][1:-1]
            for letter in _LETTERS
            if len(parts := _pre_tokenize(tokenizer, f"a{letter}a")) == 1
        }
        self._letters = "".join(map(chr, self._spellings))
        self._stops = "".join(
            s for s in string.punctuation if _pre_tokenize(tokenizer, f"a{s}")[0] == "a"
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array(
            [_PROBE_TEXT, *map(str, tokenizer.get_added_tokens_decoder().values())]
        )
        if not np.array_equal(self(probe)[0], _encode(tokenizer, probe)[0]):
            raise ValueError("This tokenizer cannot be applied by word.")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _encode_by_word(texts.cast(pa.string()), self._ids_of_spellings)

    def _ids_of_spellings(self, words: pa.Array) -> pa.ListArray:
        """Lower-case each word of plain letters and part it from the punctuation after it."""
        stems = pc.ascii_rtrim(words, self._stops)
        stops = pc.utf8_ltrim(words, self._letters)
        parted = pc.binary_join_element_wise(pc.ascii_lower(stems), stops, " ")
        # Any other character stays in both the stem and the stops, which makes them too long.
        is_plain = pc.equal(
            pc.binary_length(parted), pc.add(pc.binary_length(words), 1)
        )
        simplified = pc.if_else(is_plain, parted, words)
        return arrays.list_array(*_encode_by_word(simplified, self._remembered))

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        met = pc.index_in(self._words, words)
        places = np.full(len(words), -1)
        places[met.drop_null().to_numpy()] = np.flatnonzero(met.is_valid())
        is_bare = pc.binary_length(pc.utf8_ltrim(words, self._letters)).to_numpy() == 0

        known_words = [self._words]
        known_ids = [self._ids]
        ways = (self._ids_of_bare, is_bare), (
            partial(_encode_words, self._tokenizer),
            ~is_bare,
        )
        for ids_of, is_own in ways:
            new = np.flatnonzero((places < 0) & is_own)
            places[new] = sum(map(len, known_words)) + np.arange(len(new))
            for start in range(0, len(new), _WORD_BATCH_SIZE):
                known_words.append(words.take(new[start : start + _WORD_BATCH_SIZE]))
                known_ids.append(ids_of(known_words[-1]))
        ids = pa.concat_arrays(known_ids)
        if ids.nbytes <= CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays(known_words), ids
        return ids.take(places)

    def _ids_of_bare(self, words: pa.Array) -> pa.ListArray:
        """The ids that the tokenizer's model gives to words of nothing but letters."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        counts = []
        for word in words.to_numpy(zero_copy_only=False):
            found = tokenize(word.translate(self._spellings))
            ids += [token.id for token in found]
            counts.append(len(found))
        return arrays.list_array(np.array(ids, TOKEN_ID_DTYPE), counts)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """What the tokenizer hands to its model for this text."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode many words as one text with a mark after each, or singly if one holds the mark."""
    text = "".join(f"{word} {_WORD_SEPARATOR} " for word in words.tolist())
    marked, alone = tokenizer.encode_batch_fast(
        [text, _WORD_SEPARATOR], add_special_tokens=False
    )
    ids = np.array(marked.ids, TOKEN_ID_DTYPE)
    ends = np.flatnonzero(np.isin(ids, alone.ids))
    if len(alone) != 1 or len(ends) != len(words):
        return arrays.list_array(*_encode(tokenizer, words))
    return arrays.list_array(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
