"""Token files round-trip the tokenizer's ids in order and can be decoded from the file format alone."""

import hashlib
import json
import os
import shutil
from collections import Counter
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from funnelcast.errors import DataQualityError, MissingInputError, SettingsError
from funnelcast.llm.queries import token_file_round_trip
from funnelcast.llm.token_files import Compression, read_token_files, write_token_files
from tests.llm.samples import edge_case_documents, prose, with_clashing_columns

HEADER_BYTES = 40


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, end_id=2, name="word_bpe_49k.json"):
    encoded = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encoded]


@pytest.fixture(scope="module")
def short_rows():
    """Return short documents in random order, built from a shared pool of sentences."""
    rng = Random(31)
    sentences = [prose(rng, 8) for _ in range(60)]
    return [
        (doc_id, ". ".join(rng.sample(sentences, 3)))
        for doc_id in rng.sample(range(3000), 1500)
    ]


@pytest.fixture(scope="module")
def folder(documents, short_rows, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files é")
    small_shards = Compression(shard_text_bytes=50_000)
    write_token_files(
        documents(short_rows).repartition(3),
        str(output_dir),
        tokenizer_file(),
        2,
        compression=small_shards,
    )
    return output_dir


@pytest.mark.parametrize(
    ("name", "end_id", "by_word"),
    [("word_bpe_49k.json", 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_round_trips_all_rows_in_doc_id_order(
    spark, documents, short_rows, tmp_path, name, end_id, by_word
):
    rows = [*short_rows[:200], (-5, "It's <|endoftext|> ΟΔΟΣ \U0001f600")]
    rows += [
        (doc_id, text and text[: None if by_word else 5000])
        for doc_id, text, _ in edge_case_documents()
    ]
    docs = with_clashing_columns(documents(rows))
    compression = Compression(shard_text_bytes=500_000)
    write_token_files(
        docs,
        str(tmp_path),
        tokenizer_file(name),
        end_id,
        by_word=by_word,
        compression=compression,
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    doc_ids, texts = zip(*rows)
    expected = Counter(zip(doc_ids, reference_token_ids(texts, end_id, name)))
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert all(4 * row.n_tokens == len(row.ids) for row in actual)


def test_files_can_be_read_without_the_library(folder, short_rows):
    dictionary = (folder / "dictionary.bin").read_bytes()
    shards = sorted((folder / "shards").iterdir())
    digest = hashlib.sha256(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    assert (
        json.loads((folder / "manifest.json").read_text())["dictionary_sha256"]
        == digest.hexdigest()
    )
    assert len(shards) > 2 and {
        path.read_bytes()[:HEADER_BYTES] for path in shards
    } == {b"TOKENS1\2" + digest.digest()}

    expected = reference_token_ids([text for _, text in sorted(short_rows)])
    frames = b"".join(path.read_bytes()[HEADER_BYTES:] for path in shards)
    stream = decompressor.stream_reader(frames, read_across_frames=True).read()
    assert np.frombuffer(stream, "<u2").astype("<u4").tobytes() == b"".join(expected)
    entry = pq.read_table(folder / "index").to_pylist()[777]
    frame = (folder / "shards" / entry["shard"]).read_bytes()[entry["offset"] :][
        : entry["size"]
    ]
    assert (
        np.frombuffer(decompressor.decompress(frame), "<u2").astype("<u4").tobytes()
        == expected[777]
    )

    size_without_dictionary = sum(
        len(zstandard.compress(np.frombuffer(ids, "<u4").astype("<u2").tobytes()))
        for ids in expected
    )
    assert len(frames) + len(dictionary) < 0.6 * size_without_dictionary


def test_selective_read_skips_unrequested_frames(
    spark, frame, folder, short_rows, tmp_path
):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    selected_docs = dict(short_rows[:5])
    # Corrupt all unrequested frames, and add an orphaned shard to simulate a lost task.
    for entry in pq.read_table(copy_dir / "index").to_pylist():
        if entry["id"] not in selected_docs:
            with open(copy_dir / "shards" / entry["shard"], "r+b") as shard:
                shard.seek(entry["offset"] + entry["size"] - 4)
                shard.write(b"oops")
    (copy_dir / "shards" / "00000000-lost.tokens").write_bytes(b"half a shard")
    requested_ids_df = frame(
        "number bigint",
        [(doc_id,) for doc_id in [*selected_docs, *selected_docs, -1, None]],
    )
    actual = read_token_files(spark, str(copy_dir), requested_ids_df).collect()
    assert sorted((row.doc_id, bytes(row.ids)) for row in actual) == sorted(
        zip(selected_docs, reference_token_ids(selected_docs.values()))
    )
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(copy_dir)).collect()


def test_detects_dictionary_mismatch(spark, folder, tmp_path):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    shard = next((copy_dir / "shards").iterdir())
    shard.write_bytes(b"TOKENS1\2" + bytes(32) + shard.read_bytes()[HEADER_BYTES:])
    with pytest.raises(Exception, match="written with another dictionary"):
        read_token_files(spark, str(copy_dir)).collect()
    (copy_dir / "dictionary.bin").write_bytes(b"something else")
    with pytest.raises(DataQualityError, match="not the one that its manifest names"):
        read_token_files(spark, str(copy_dir))


def test_handles_tiny_and_empty_corpora_and_rejects_invalid_directories(
    spark, documents, folder, tmp_path
):
    for name, rows, expected in (
        ("empty", [], []),
        ("tiny", [(7, None)], [(7, 0, 1, b"\2\0\0\0")]),
    ):
        write_token_files(
            documents(rows), str(tmp_path / name), tokenizer_file(), 2, by_word=True
        )
        assert read_token_files(spark, str(tmp_path / name)).collect() == expected
    with pytest.raises(SettingsError, match="never overwritten"):
        write_token_files(documents([]), str(folder), tokenizer_file(), 2)
    with pytest.raises(MissingInputError, match="manifest"):
        read_token_files(spark, str(tmp_path))


def test_round_trip_query_returns_offsets_and_checksums(spark, small_tables):
    docs = pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id")
    ids = reference_token_ids(docs["text"].to_pylist())
    token_counts = [len(packed_ids) // 4 for packed_ids in ids]
    expected = list(
        zip(
            docs["doc_id"].to_pylist(),
            [0, *accumulate(token_counts)],
            token_counts,
            map(crc32, ids),
        )
    )
    result_df = token_file_round_trip(spark, small_tables)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
