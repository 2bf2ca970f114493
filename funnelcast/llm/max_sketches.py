"""Search index blocks that store exact term frequencies and sketches that give upper bounds on term impacts.

A document's sketch is an array of one-byte cells. Each term is hashed to a few cells, and each cell stores the maximum
impact hashed to it, rounded up. The minimum over a term's cells is therefore an upper bound on the term's impact, and
is usually zero if the document does not contain the term (Bruch, Nardini, Ingber and Liberty, 2023).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from funnelcast.llm.batches import lengths_to_offsets, runs, spans
from funnelcast.llm.packed import pack, pack_sorted, unpack, unpack_sorted
from funnelcast.llm.words import count_words, hash_strings, mix64, split_words

BLOCK_COLUMNS = """terms array<bigint>, holders array<bigint>,
    postings binary, counts binary, norms binary, widths binary, sketches binary"""

# Impacts are fixed-point values in millionths, quantized to fit in a one-byte cell.
_WHOLE, _STEP = 1_000_000, 4_000
_MIN_WIDTH = 32

# Terms consist of ASCII alphanumerics and any non-ASCII characters. All other bytes are replaced with spaces.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_TERM_BYTES = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class IndexSettings:
    """BM25 parameters and sketch size. The sketch size affects only speed, not results.

    ``saturation`` is k1 in tenths and ``length_weight`` is b in percent. A sketch has at least ``cells_per_term``
    cells per distinct term in its document, and each term is hashed to ``n_hashes`` cells. As in a Bloom filter,
    bounds are tightest when ``n_hashes`` is about 0.7 times ``cells_per_term``.
    """

    saturation: int = 8
    length_weight: int = 75
    cells_per_term: float = 6
    n_hashes: int = 4

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return BM25 length normalization factors in percent. Intermediate products may exceed 64 bits."""
        relative_lengths = (
            lengths.astype(object) * (self.length_weight * n_docs) // n_terms
        )
        return 100 - self.length_weight + relative_lengths.astype(np.int64)

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the BM25 impacts for the given term frequencies and document length norms."""
        return (
            1000 * _WHOLE * term_freqs // (1000 * term_freqs + self.saturation * norms)
        )

    def cells(self, terms: np.ndarray) -> np.ndarray:
        """Return term hashes, one row per hash function. A term's cell is its hash modulo the sketch width."""
        return mix64(
            terms.view(np.uint64) + np.arange(self.n_hashes, dtype=np.uint64)[:, None]
        ).view(np.int64)


class TermCounts(NamedTuple):
    """Sparse counts: ``terms[places[i]]`` occurs ``counts[i]`` times in text ``texts[i]``. Sorted by text, then term."""

    terms: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class QueryBatch(NamedTuple):
    """Query term weights in compressed sparse row (CSR) format.

    Query ``q`` assigns ``weights[i]`` to ``terms[places[i]]`` for each i in ``range(offsets[q], offsets[q + 1])``.
    """

    terms: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return the number of terms in each text, including repeats."""
    return count_words(_normalize_texts(texts))


def bags_of_terms(texts: pa.Array) -> TermCounts:
    """Return the term frequencies of each text. Terms are identified by a 64-bit hash."""
    words = split_words(_normalize_texts(texts))
    terms, term_indices = np.unique(
        hash_strings(words.vocabulary).view(np.int64), return_inverse=True
    )
    lengths = np.diff(words.offsets)
    stride = max(len(terms), 1)
    occurrences = (
        np.repeat(np.arange(len(texts)) * stride, lengths) + term_indices[words.codes]
    )
    postings, counts = np.unique(occurrences, return_counts=True)
    return TermCounts(terms, *np.divmod(postings, stride), counts, lengths)


def build_index_block(
    term_counts: TermCounts, norms: np.ndarray, settings: IndexSettings
) -> dict[str, np.ndarray | bytes]:
    """Build the ``BLOCK_COLUMNS`` for a batch of documents. ``holders`` is the document frequency of each term."""
    min_widths = np.maximum(
        settings.cells_per_term * np.bincount(term_counts.texts, minlength=len(norms)),
        _MIN_WIDTH,
    )
    widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
    starts = np.empty_like(widths)
    for doc_indices, width, start in _sketch_layout(widths):
        starts[doc_indices] = start + width * np.arange(len(doc_indices))
    quantized_impacts = (
        -(-settings.impacts(term_counts.counts, norms[term_counts.texts]) // _STEP)
    ).astype(np.uint8)
    sketches = np.zeros(widths.sum(), np.uint8)
    offsets = starts[term_counts.texts]
    masks = widths[term_counts.texts] - 1
    for hashes in settings.cells(term_counts.terms):
        np.maximum.at(
            sketches, offsets + (hashes[term_counts.places] & masks), quantized_impacts
        )
    return {
        "terms": term_counts.terms,
        "holders": np.bincount(term_counts.places),
        "postings": pack_sorted(
            term_counts.texts * len(term_counts.terms) + term_counts.places
        ),
        "counts": pack(term_counts.counts),
        "norms": pack(norms),
        "widths": pack(widths),
        "sketches": pack(sketches),
    }


class IndexBlock:
    """A row produced by ``build_index_block``, deserialized for searching."""

    def __init__(self, row: pa.StructScalar, settings: IndexSettings) -> None:
        self._settings = settings
        self._terms = row["terms"].values.to_numpy()
        self._postings = unpack_sorted(row["postings"].as_py())
        self._counts = unpack(row["counts"].as_py())
        self._norms = unpack(row["norms"].as_py())
        cells = unpack(row["sketches"].as_py(), np.uint8)
        # Transpose to (cell, document) so that one lookup covers all documents with the same sketch width.
        self._sketches = [
            (
                doc_indices,
                cells[start : start + width * len(doc_indices)]
                .reshape(-1, width)
                .T.copy(),
            )
            for doc_indices, width, start in _sketch_layout(
                unpack(row["widths"].as_py())
            )
        ]

    def bounds(self, queries: QueryBatch) -> np.ndarray:
        """Return an upper bound on the score of every (query, document) pair, using only the sketches."""
        hashes = self._settings.cells(queries.terms)
        term_bounds = np.hstack(
            [
                sketch[hashes & len(sketch) - 1].min(axis=0)
                for _, sketch in self._sketches
            ]
        )
        weights = queries.weights.astype(np.float64)
        sums = [
            weights[start:end] @ term_bounds[queries.places[start:end]]
            for start, end in pairwise(queries.offsets)
        ]
        block_order = np.argsort(
            np.concatenate([doc_indices for doc_indices, _ in self._sketches])
        )
        return np.array(sums, np.int64)[:, block_order] * _STEP

    def scores(
        self, queries: QueryBatch, query_indices: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Return the exact score of each given (query, document) pair."""
        term_indices = _find_sorted_indices(self._terms, queries.terms)[queries.places]
        sizes = np.diff(queries.offsets)[query_indices]
        entries, pairs = spans(queries.offsets[query_indices], sizes), np.repeat(
            np.arange(len(query_indices)), sizes
        )
        in_block = term_indices[entries] >= 0
        entries, pairs = entries[in_block], pairs[in_block]
        posting_indices = _find_sorted_indices(
            self._postings,
            doc_indices[pairs] * len(self._terms) + term_indices[entries],
        )
        entries, pairs, posting_indices = (
            column[posting_indices >= 0] for column in (entries, pairs, posting_indices)
        )
        impacts = self._settings.impacts(
            self._counts[posting_indices], self._norms[doc_indices[pairs]]
        )
        scores = np.zeros(len(query_indices), np.int64)
        np.add.at(scores, pairs, queries.weights[entries] * impacts)
        return scores


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and replace term separators with spaces."""
    # A slice shares the buffer of its whole batch, so copy it to get only the slice's bytes.
    compact = pa.concat_arrays([texts.fill_null("")])
    _, offsets, data = compact.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES))
    return pa.Array.from_buffers(
        compact.type, len(compact), [None, offsets, translated]
    )


def _sketch_layout(widths: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield (document indices, width, start offset) for each distinct sketch width, in ascending order."""
    order = np.argsort(widths, kind="stable")
    starts = lengths_to_offsets(widths[order])
    return (
        (order[first:end], widths[order[first]], starts[first])
        for first, end in runs(widths[order])
    )


def _find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is missing."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)
