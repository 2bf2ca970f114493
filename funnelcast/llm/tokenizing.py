"""Tokenize documents and split them into chunks that fit a training sequence."""

import os
from array import array
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelcast.errors import SettingsError
from funnelcast.llm.batches import lengths_to_offsets, slices, spans
from funnelcast.llm.lookups import get_column_type
from funnelcast.llm.words import EncodedWords, split_words
from funnelcast.runtime import Batches, map_batches

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 256
_PUNCTUATION = '.,;:!?#$%&*)"'
# Latin, Greek or Cyrillic letters that remain letters when lowercased, followed by optional punctuation.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿα-ωА-я]+"
_PLAIN_WORD_PATTERN = f"^{_LETTERS}[{_PUNCTUATION}]*$"
_PROBE_TEXT = " One two,\tTHREE?!\n\nfour.  5 \r\x0b\x0cit's é "


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split the result into chunks of up to ``max_length`` tokens.

    Returns the ID column, ``piece`` (the zero-based chunk index), ``start``, ``length`` and ``ids`` (packed as
    little-endian uint32). Other columns are ignored. A null or empty text produces one chunk with only the EOS token.
    Each row is chunked independently, even if its ID is null or duplicated. Empty input produces no chunks.

    ``tokenizer_file`` is a Hugging Face ``tokenizers`` JSON file on the machine that submits the job. If the
    tokenizer ignores case, drops whitespace and splits punctuation from letters, ``by_word`` produces the
    same IDs several times faster.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word and not Encoder(definition).works_by_word():
        raise SettingsError(
            "by_word needs a tokenizer that ignores case and spacing and splits off punctuation"
        )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def chunk_batches(batches: Batches) -> Batches:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast_state.value:
            # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in slices(batches):
            ids, offsets = (
                encoder.encode_words(batch["text"])
                if by_word
                else encoder.encode(batch["text"])
            )
            ids, lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
            n_chunks = -(-lengths // max_length)
            row_indices = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_indices = spans(0, n_chunks)
            chunk_lengths = np.minimum(
                lengths[row_indices] - chunk_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_length,
                    "length": chunk_lengths,
                    "ids": [
                        chunk.tobytes()
                        for chunk in np.split(
                            ids, lengths_to_offsets(chunk_lengths)[1:-1]
                        )
                    ],
                }
            )

    texts = docs.select(
        F.col(id_column).alias("id"),
        F.make_valid_utf8(F.col(text_column).cast("string")).alias("text"),
    )
    schema = f"id {get_column_type(texts, 'id')}, piece int, start bigint, length bigint, ids binary"
    return map_batches(texts, chunk_batches, schema).withColumnRenamed("id", id_column)


class Encoder:
    """Tokenizer wrapper that encodes a batch of texts as a flat array of token IDs with offsets."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each text as a whole."""
        encoded = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(encoded), _TOKEN_ID_DTYPE
        ), lengths_to_offsets(list(map(len, encoded)))

    def encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the parts of each distinct word once, then assemble the token IDs for each text."""
        words = split_words(texts)
        return _assemble_token_ids(
            *self._encode_parts(_split_trailing_punctuation(words.vocabulary)), words
        )

    def works_by_word(self) -> bool:
        """Return whether per-word and full-text encoding agree on a sample of mixed spacing, case and punctuation."""
        sample = pa.array([_PROBE_TEXT])
        return np.array_equal(self.encode(sample)[0], self.encode_words(sample)[0])

    def _encode_parts(self, parts: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Encode word parts, calling the tokenizer only for cache misses."""
        if len(self._known) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since the earliest tend to be the most frequent words.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE * 3 // 4))
        vocabulary = parts.vocabulary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, vocabulary))
        misses = np.array(
            [code for code, ids in enumerate(packed) if ids is None], np.int64
        )
        is_alpha = pc.match_substring_regex(
            parts.vocabulary.take(misses), f"^{_LETTERS}$"
        ).to_numpy(False)
        for group_codes, encode in (
            (misses[is_alpha], self._encode_together),
            (misses[~is_alpha], self._encode_each),
        ):
            for start in range(0, len(group_codes), _WORDS_PER_CALL):
                codes = group_codes[start : start + _WORDS_PER_CALL].tolist()
                for code, ids in zip(
                    codes, encode([vocabulary[code] for code in codes])
                ):
                    packed[code] = self._known[vocabulary[code]] = ids
        ids = np.frombuffer(b"".join(packed), np.uintc)
        return _assemble_token_ids(
            ids.astype(_TOKEN_ID_DTYPE),
            lengths_to_offsets(np.fromiter(map(len, packed), np.int64)) // ids.itemsize,
            parts,
        )

    def _encode_each(self, words: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode the words as a single string, which halves the cost, then split the IDs by word.

        Splitting requires exactly one end-of-word token per word; otherwise the words are encoded separately.
        """
        ids = np.frombuffer(packed := self._encode_each([" ".join(words)])[0], np.uintc)
        end_offsets = (
            ids.itemsize * (np.flatnonzero(self._ends_word[ids]) + 1)
        ).tolist()
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return [packed[start:end] for start, end in pairwise([0, *end_offsets])]


def _split_trailing_punctuation(words: pa.Array) -> EncodedWords:
    """Split each word into its letters (with A-Z lowercased) and its trailing punctuation.

    This lets "Word", "word" and "word," share one tokenizer call. Words of any other form are left unchanged.
    """
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    normalized = pc.if_else(is_plain, pc.ascii_lower(words), words)
    prefix_lengths = pc.binary_length(
        pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), words)
    ).to_numpy()
    offsets = lengths_to_offsets(
        np.column_stack(
            [prefix_lengths, pc.binary_length(words).to_numpy() - prefix_lengths]
        ).ravel()
    ).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), normalized.buffers()[2]
    ).dictionary_encode()
    return EncodedWords(
        parts.dictionary, parts.indices.to_numpy(), 2 * np.arange(len(words) + 1)
    )


def _assemble_token_ids(
    ids: np.ndarray, offsets: np.ndarray, texts: EncodedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Build the token IDs and offsets of dictionary-encoded texts from those of their vocabulary entries."""
    lengths = np.diff(offsets)[texts.codes]
    return (
        ids[spans(offsets[texts.codes], lengths)],
        lengths_to_offsets(lengths)[texts.offsets],
    )
