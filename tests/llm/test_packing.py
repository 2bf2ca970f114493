"""Tests that sequence packing preserves every token and uses as few sequences as best-fit decreasing."""

import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelcast.errors import DataQualityError, SettingsError
from funnelcast.llm.packing import pack_pieces, plan_slots
from funnelcast.llm.tokenizing import Encoder, tokenize_and_chunk
from tests.llm.samples import edge_case_documents, prose, with_clashing_columns

CAPACITY = 512


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=120))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    loads, placed = Counter(), Counter()
    for (
        length,
        first_rank,
        end_rank,
        per_sequence,
        first_sequence,
        first_offset,
    ) in plan_slots(Counter(lengths), 20):
        assert first_rank == placed[length]
        placed[length] = end_rank
        for step in range(end_rank - first_rank):
            sequence = first_sequence + step // per_sequence
            assert loads[sequence] == first_offset + step % per_sequence * length
            loads[sequence] += length
    assert placed == Counter(lengths) and sorted(loads.values()) == best_fit_loads(
        lengths, 20
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_sequences_contain_every_token_without_gaps(
    documents, name, by_word, like_a_cluster
):
    rng = Random(12)
    rows = [
        (doc_id, prose(rng, rng.choice([7, rng.randint(1, 300)])))
        for doc_id in range(400)
    ]
    rows += [
        (400, "It's <|endoftext|> ΟΔΟΣ é ́x \x1c\x85 a　b \U0001f600"),
        (401, "a " * (CAPACITY - 1)),
    ]
    rows += [
        (doc_id, text and text[: None if by_word else 5000])
        for doc_id, text, _ in edge_case_documents()
    ]
    pieces = tokenize_and_chunk(
        with_clashing_columns(documents(rows)),
        tokenizer_file(name),
        CAPACITY,
        0,
        by_word=by_word,
    )
    packed = sorted(
        pack_pieces(with_clashing_columns(pieces), CAPACITY).collect(),
        key=lambda row: row.offset,
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.update(
            (doc_id, pos // CAPACITY, pos, ids[pos : pos + CAPACITY].tobytes())
            for pos in range(0, len(ids), CAPACITY)
        )
    assert (
        Counter((row.doc_id, row.piece, row.start, bytes(row.ids)) for row in packed)
        == expected
    )

    loads = defaultdict(int)
    for row in packed:
        assert (
            row.offset == loads[row.sequence_id]
            and 4 * row.length == len(row.ids)
            and row.key == "extra"
        )
        loads[row.sequence_id] += row.length
    short_lengths = [row.length for row in packed if row.length < CAPACITY]
    assert sorted(loads.values()) == best_fit_loads(short_lengths, CAPACITY) + [
        CAPACITY
    ] * (len(packed) - len(short_lengths))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    )


TEXT_FRAGMENTS = [
    *"aAsSJÉéßİſΣςЯя1 \n\xa0.,!)'\"<-\u030c",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    column = pa.array(texts, pa.string())
    assert all(
        map(np.array_equal, encoder.encode_words(column), encoder.encode(column))
    )


def test_handles_invalid_lengths_and_empty_input(frame, documents):
    pieces = frame("length int, offset string", [(None, "x"), (0, "x"), (3, "x")])
    assert set(pack_pieces(pieces, 4).collect()) == {
        (None, None, None),
        (0, None, None),
        (3, 0, 0),
    }
    with pytest.raises(DataQualityError, match="longer than 2"):
        pack_pieces(pieces, 2)
    assert pack_pieces(
        tokenize_and_chunk(documents([]), tokenizer_file("word_bpe_49k.json"), 4, 0), 4
    ).isEmpty()


def test_by_word_rejects_whitespace_preserving_tokenizer(odd_docs):
    with pytest.raises(SettingsError):
        tokenize_and_chunk(
            odd_docs, tokenizer_file("byte_bpe_50k.json"), CAPACITY, 0, by_word=True
        )
