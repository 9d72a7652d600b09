"""Tests that per-word encoding matches full-text encoding while avoiding most tokenizer work."""

import itertools
import random
import string

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from jewelcase.llm import tokens
from tests.llm.test_packing import tokenizer_file


class CountingTokenizer:
    """Tokenizer wrapper that counts the characters it has to normalize and pre-tokenize."""

    def __init__(self):
        self.plain = Tokenizer.from_file(tokenizer_file())
        self.characters = 0

    def __getattr__(self, name: str):
        return getattr(self.plain, name)

    def encode(self, text: str, **options):
        self.characters += len(text)
        return self.plain.encode(text, **options)

    def encode_batch_fast(self, texts: list[str], **options):
        self.characters += sum(map(len, texts))
        return self.plain.encode_batch_fast(texts, **options)


def assert_ids_match_full_encoding(
    tokenizer: CountingTokenizer, texts: list[str]
) -> None:
    ids, counts = tokens._WordEncoder(tokenizer)(pa.array(texts))
    expected = [
        tokenizer.plain.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert counts.tolist() == [*map(len, expected)]
    assert ids.tolist() == [*itertools.chain(*expected)]


@pytest.mark.parametrize(
    "letters, stops", [("aéßÖñł", ""), ("отЛивё", ","), ("abcDEF", "?!)")]
)
def test_unseen_alphabetic_words_skip_per_word_normalization(letters, stops):
    # The words are synthetic, and each occurs once.
    words = ["".join(word) + stops for word in itertools.product(letters, repeat=5)]
    tokenizer = CountingTokenizer()
    assert_ids_match_full_encoding(tokenizer, [" ".join(words)])
    assert tokenizer.characters < 500


def test_token_ids_match_for_characters_in_any_word_position():
    texts = [f"{c} {c}{c} {c}ab a{c}b Ab{c} ab{c}!" for c in map(chr, range(0x2200))]
    assert_ids_match_full_encoding(CountingTokenizer(), texts)


def test_token_ids_match_around_punctuation_accents_and_special_tokens():
    # The texts are synthetic: random combinations of fragments that can affect token boundaries.
    fragments = [
        *string.punctuation,
        *"   aeSéİǅŉЙΣ1\u0301\u0338\x01",
        "word",
        "'s",
        "'LL",
        "</w>",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "endoftext|>"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(30_000)]
    assert_ids_match_full_encoding(CountingTokenizer(), texts)


def test_rejects_tokenizer_that_preserves_case_and_whitespace():
    with pytest.raises(ValueError, match="by word"):
        tokens._WordEncoder(Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")))
