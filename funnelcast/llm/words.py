"""Word tokenization and n-gram hashing for batches of texts.

Words are delimited by ASCII whitespace (space, tab, line feed, vertical tab, form feed, carriage
return). A null text has no words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from funnelcast.llm.batches import lengths_to_offsets, spans

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, lower: bool = False) -> EncodedWords:
    """Tokenize texts, optionally lowercasing A-Z. Dictionary encoding lets later steps run once per distinct word."""
    tokens, is_word, offsets = _split_on_whitespace(
        pc.ascii_lower(texts) if lower else texts
    )
    encoded = tokens.filter(is_word).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def count_words(texts: pa.Array) -> np.ndarray:
    """Return the number of words in each text."""
    return np.diff(_split_on_whitespace(texts)[2])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and per-text offsets. A non-empty text shorter than ``ngram_size`` is one n-gram."""
    lengths = np.diff(offsets)
    padded_starts = lengths_to_offsets(lengths + ngram_size - 1)
    padded = np.zeros(padded_starts[-1] + ngram_size, np.uint64)
    padded[spans(padded_starts[:-1], lengths)] = hashes
    rolling = padded[:-ngram_size].copy()
    for step in range(1, ngram_size):
        rolling *= _GOLDEN
        rolling += padded[step : step - ngram_size]
    counts = np.maximum(lengths - ngram_size + 1, np.minimum(lengths, 1))
    return mix64(rolling[spans(padded_starts[:-1], counts)]), lengths_to_offsets(counts)


def _split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return whitespace-delimited tokens, a mask of the non-empty ones, and per-text offsets into the non-empty ones."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return tokens, is_word, lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
