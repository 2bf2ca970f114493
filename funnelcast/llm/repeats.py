"""Find long token runs shared by pages of the same host, using a suffix array over their concatenated token streams.

Each task processes one shard, which holds all or some of a host's pages. Blocks are classified in three steps: find
the repeated runs, count the original pages containing each, and measure how much of each slot they cover. Each step
returns per-shard counts, and the next step takes the host-level ``totals`` of those counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from funnelcast.llm.batches import lengths_to_offsets, spans
from funnelcast.llm.html_blocks import ColumnarPage
from funnelcast.llm.words import hash_ngrams, hash_strings, mix64, split_words

_TAG_TOKENS = 2
# Run ids start at 1. This id is reserved for a virtual run that every page contains.
_ALL_PAGES = 0
# Winnowing window size: a run's anchor is the minimum-hash n-gram among this many overlapping n-grams of the run.
_STRETCHES = 4
# Block repetition classes: unique, on some pages, in a slot of mostly shared text, or on most pages of the host.
OWN, SHARED, STOCK, TEMPLATE = range(4)


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying repeated blocks as boilerplate.

    A block is repeated if shared runs of ``min_run`` tokens cover ``min_coverage`` of its words. Articles quote each
    other, so a body paragraph is removed only if it appears on ``template_share`` of the host's pages, and on at least
    ``min_template_pages``. Pages whose unique words reach neither ``min_own_words`` nor a fifth of their text may be
    duplicates of one article; they are still cleaned, but do not count towards template detection. ``shard_pages`` and
    ``shard_bytes`` roughly cap how much of a host goes into one suffix array; they only affect performance.
    """

    min_run: int = 8
    min_coverage: float = 0.8
    template_share: float = 0.7
    min_template_pages: int = 4
    min_own_words: int = 30
    shard_pages: int = 256
    shard_bytes: int = 4 << 20


def suffix_intervals(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's interval id in the suffix array. An interval's suffixes share their first ``depth`` tokens.

    Suffixes are sorted by prefix doubling, and only to that depth: a longer repeat is a chain of such intervals.
    """
    ranks, sorted_depth = tokens.astype(np.int64), 1
    while sorted_depth < depth and len(ranks):
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks * (ranks.max() + 2)
        keys[:-step] += ranks[step:] + 1
        suffix_array = np.argsort(keys)
        ranks[suffix_array] = lengths_to_offsets(np.diff(keys[suffix_array]) > 0)
        sorted_depth += step
    return ranks


class TokenLayout:
    """Layout of page blocks in one token stream, with each block's words enclosed by tokens for its slot in the page.

    The slot tokens let a short label count as a long repeat when it appears in the same markup. ``pages`` holds each
    block's page index, and a unique sentinel token after each page stops repeats from crossing page boundaries.
    """

    def __init__(self, n_words: np.ndarray, pages: np.ndarray) -> None:
        self.n_words, self.pages = n_words, pages
        self.ends_page = np.diff(pages, append=-1) != 0
        self.sizes = n_words + 2 * _TAG_TOKENS + self.ends_page
        self.offsets = lengths_to_offsets(self.sizes)
        self.page_ends = self.offsets[1:][self.ends_page]
        self.first_words = self.offsets[:-1] + _TAG_TOKENS

    def stream(
        self,
        slot_tokens: np.ndarray,
        word_tokens: np.ndarray,
        page_end_tokens: np.ndarray,
    ) -> np.ndarray:
        """Build the token stream from one token per block slot, per word and per page end."""
        tokens = np.repeat(slot_tokens, self.sizes)
        tokens[self.page_ends - 1] = page_end_tokens[self.pages[self.ends_page]]
        tokens[spans(self.first_words, self.n_words)] = word_tokens
        return tokens

    def within(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the tokens covered by runs of ``length`` tokens beginning at ``starts``."""
        deltas = np.zeros(self.offsets[-1] + 1, np.int32)
        deltas[starts] = 1
        deltas[starts + length] -= 1
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0

    def covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the fraction of each block's words covered by the given runs."""
        prefix_sums = lengths_to_offsets(self.within(starts, length))
        return (
            prefix_sums[self.first_words + self.n_words] - prefix_sums[self.first_words]
        ) / self.n_words


class BlockRepeatStats(NamedTuple):
    """Each block's slot and word count, and whether it appears on at least two, or on most, original pages."""

    slots: np.ndarray
    n_words: np.ndarray
    is_shared: np.ndarray
    is_template: np.ndarray

    def slot_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return ascending keys and their counts, two per slot: total words and words in shared blocks."""
        slots, slot_indices = np.unique(self.slots, return_inverse=True)
        counts = [
            np.bincount(slot_indices, n_words)
            for n_words in (self.n_words, self.n_words * self.is_shared)
        ]
        return (2 * slots[:, None] + [0, 1]).ravel(), np.column_stack(
            counts
        ).ravel().astype(np.int64)

    def kinds(self, totals: np.ndarray, rules: BoilerplateRules) -> np.ndarray:
        """Return each block's repetition class."""
        shared_ratios = totals[1::2] / totals[::2]
        is_shared = self.is_shared > 0
        is_stock = is_shared & (
            shared_ratios[np.unique(self.slots, return_inverse=True)[1]]
            >= rules.min_coverage
        )
        return np.select(
            [self.is_template > 0, is_stock, is_shared], [TEMPLATE, STOCK, SHARED], OWN
        )


class ShardSummary(NamedTuple):
    """A shard without its text: pages, blocks, and selected suffixes as delta-encoded starts and interval ids."""

    is_counted: np.ndarray
    pages: np.ndarray
    slots: np.ndarray
    n_words: np.ndarray
    is_furniture: np.ndarray
    gaps: np.ndarray
    runs: np.ndarray

    def holders(self, page_mask: np.ndarray | bool = True) -> np.ndarray:
        """Return each run's document frequency among the selected pages that are counted in this shard."""
        page_mask = page_mask & (self.is_counted > 0)
        n_pages = max(len(self.is_counted), 1)
        pages = np.repeat(self.pages, TokenLayout(self.n_words, self.pages).sizes)[
            self.gaps.cumsum()
        ]
        keys = np.sort((self.runs * n_pages + pages)[page_mask[pages]])
        counts = np.bincount(
            keys[np.diff(keys, prepend=-1) > 0] // n_pages,
            minlength=self.runs.max(initial=0) + 1,
        )
        counts[_ALL_PAGES] = page_mask.sum()
        return counts

    def originals(self, totals: np.ndarray, rules: BoilerplateRules) -> np.ndarray:
        """Return a mask of the original pages: those with enough words not shared with any other page."""
        content_words = self.n_words * (self.is_furniture == 0)
        n_pages = len(self.is_counted)
        unique_words = np.bincount(
            self.pages, content_words * ~self._is_covered(totals >= 2, rules), n_pages
        )
        return unique_words >= np.clip(
            np.bincount(self.pages, content_words, n_pages) / 5, 1, rules.min_own_words
        )

    def verdicts(self, totals: np.ndarray, rules: BoilerplateRules) -> BlockRepeatStats:
        """Flag shared and template blocks based on how many original pages contain each run."""
        template_threshold = max(
            rules.min_template_pages, rules.template_share * totals[_ALL_PAGES]
        )
        is_shared, is_template = (
            self._is_covered(totals >= min_pages, rules)
            for min_pages in (2, template_threshold)
        )
        return BlockRepeatStats(self.slots, self.n_words, is_shared, is_template)

    def _is_covered(self, is_common: np.ndarray, rules: BoilerplateRules) -> np.ndarray:
        coverage = TokenLayout(self.n_words, self.pages).covered(
            self.gaps.cumsum()[is_common[self.runs]], rules.min_run
        )
        return coverage >= rules.min_coverage


class TokenStream:
    """The concatenated tokens of a shard's distinct pages. Pages counted in another shard are only classified here."""

    def __init__(
        self, pages: Sequence[ColumnarPage], is_counted: np.ndarray, min_run: int
    ) -> None:
        self._is_counted = is_counted
        self._min_run = min_run
        self._slots = np.array(
            [page.slots[index] for page in pages for index in page.holders], np.int64
        )
        self._is_furniture = np.array(
            [flag for page in pages for flag in page.is_furniture], bool
        )
        self._words = split_words(
            pa.array([text for page in pages for text in page.texts], pa.string())
        )
        page_indices = np.repeat(
            np.arange(len(pages)), [len(page.texts) for page in pages]
        )
        self._layout = TokenLayout(np.diff(self._words.offsets), page_indices)
        # A run that includes its page's end sentinel cannot occur on another page.
        lengths = np.diff(self._layout.page_ends, prepend=0)
        self._starts = spans(
            self._layout.page_ends - lengths, np.maximum(lengths - min_run, 0)
        )

    def outline(self, selected_runs: np.ndarray | slice = slice(None)) -> ShardSummary:
        """Summarise the shard by sorting the selected runs' suffixes. The suffix array omits tokens outside them."""
        layout = self._layout
        words = self._words
        n_pages = len(self._is_counted)
        starts = self._starts[selected_runs]
        slot_tokens = (
            n_pages
            + len(words.vocabulary)
            + np.unique(self._slots, return_inverse=True)[1]
        )
        tokens = layout.stream(slot_tokens, n_pages + words.codes, np.arange(n_pages))
        token_mask = layout.within(starts, self._min_run)
        intervals = suffix_intervals(tokens[token_mask], self._min_run)[
            lengths_to_offsets(token_mask)[starts]
        ]
        gaps = np.diff(starts, prepend=0)
        runs = np.cumsum(np.bincount(intervals) > 0)[intervals]
        return ShardSummary(
            self._is_counted,
            layout.pages,
            self._slots,
            layout.n_words,
            self._is_furniture,
            gaps,
            runs,
        )

    def keyed(
        self, summary: ShardSummary, key_bits: int
    ) -> tuple[np.ndarray, ShardSummary]:
        """Return sorted hash keys that identify runs across shards, and the summary with runs renumbered to match."""
        keys = np.zeros(summary.runs.max(initial=0) + 1, np.int64)
        keys[summary.runs] = (
            self._hashes(self._min_run)[summary.gaps.cumsum()] >> 64 - key_bits
        ) + 1
        order = np.argsort(keys)
        return keys[order], summary._replace(runs=np.argsort(order)[summary.runs])

    def anchors(self, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the runs' anchor keys in stream order, and the number of consecutive runs each represents.

        Equal runs have equal anchors, so a run whose anchor is unique in its host is also unique. This is winnowing
        (Schleimer, Wilkerson and Aiken, 2003).
        """
        window_size = min(_STRETCHES, self._min_run)
        hashes = self._hashes(self._min_run - window_size + 1)
        min_hashes = reduce(
            np.minimum, (np.roll(hashes, -shift) for shift in range(window_size))
        )[self._starts]
        is_new = (min_hashes != np.roll(min_hashes, 1)) | (
            np.diff(self._starts, prepend=-2) > 1
        )
        offsets = np.flatnonzero(is_new)
        return (mix64(min_hashes[offsets]) >> 64 - key_bits).view(np.int64), np.diff(
            offsets, append=len(min_hashes)
        )

    def _hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each position. Hashes are consistent across shards."""
        return hash_ngrams(
            self._hashed_tokens, np.array([0, len(self._hashed_tokens)]), ngram_size
        )[0]

    @cached_property
    def _hashed_tokens(self) -> np.ndarray:
        slot_hashes = mix64(self._slots.view(np.uint64))
        word_hashes = hash_strings(self._words.vocabulary)[self._words.codes]
        return self._layout.stream(
            slot_hashes, word_hashes, np.zeros(len(self._is_counted), np.uint64)
        )


def classify_host_blocks(
    pages: Sequence[ColumnarPage], rules: BoilerplateRules
) -> np.ndarray:
    """Return each block's repetition class, assuming ``pages`` holds all of the host's distinct pages."""
    summary = TokenStream(pages, np.ones(len(pages), bool), rules.min_run).outline()
    stats = summary.verdicts(
        summary.holders(summary.originals(summary.holders(), rules)), rules
    )
    return stats.kinds(stats.slot_words()[1], rules)
