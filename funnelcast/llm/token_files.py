"""Read and write token IDs as compressed binary files with random access by document.

Each document is a separate zstandard frame. Short documents compress poorly on their own, so all frames share a
dictionary trained on the corpus. A token file directory contains:

- ``dictionary.bin``: the compression dictionary; empty if there was not enough training data.
- ``shards/*.tokens``: a header with the token ID width and the dictionary's SHA-256, followed by the frames. Documents
  are sorted by ascending ID, within each shard and across shards in name order. Token IDs are little-endian unsigned.
- ``index``: a Parquet table in the same order, with each document's ``id``, its ``shard``, the ``offset`` and ``size``
  of its frame, and ``start``, the total number of tokens in all preceding documents.
- ``manifest.json``: the dictionary and tokenizer hashes. Written last as the commit marker; reads fail without it.

Each task attempt writes a uniquely named shard, and only shards listed in the index are read. Executor loss can leave
orphaned files but cannot corrupt the output. Tasks open shards through Arrow file systems: local, HDFS, S3 and GCS.
"""

import hashlib
import os
import re
import uuid
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelcast.errors import DataQualityError, SettingsError
from funnelcast.functions.sql import aliased_columns
from funnelcast.llm.batches import SLICE_BYTES, lengths_to_offsets, runs, slices
from funnelcast.llm.lookups import get_column_type
from funnelcast.llm.tokenizing import Encoder
from funnelcast.operators.joins import join_lookup
from funnelcast.operators.ordering import with_running_totals
from funnelcast.runtime import (
    Batches,
    map_batches,
    once_per_worker,
    stored,
    working_tables,
)
from funnelcast.sources import files

_MAGIC = b"TOKENS1"
_SAMPLING_RANGE = 1 << 40


@dataclass(frozen=True)
class Compression:
    """Compression and sharding settings for token files. These do not affect the decoded token IDs.

    The dictionary is capped at ``dictionary_bytes`` and trained on ``sample_docs`` random documents, skipping those
    with more than ``sample_doc_bytes`` of text. Each shard covers about ``shard_text_bytes`` of input text.
    """

    level: int = 3
    dictionary_bytes: int = 112 << 10
    sample_docs: int = 2000
    sample_doc_bytes: int = 8 << 10
    shard_text_bytes: int = 32 << 20


@dataclass(frozen=True)
class FrameCodec:
    """Codec between a document's serialized token IDs and its zstandard frame."""

    id_bytes: int
    dictionary: bytes

    @property
    def dictionary_hash(self) -> str:
        return hashlib.sha256(self.dictionary).hexdigest()

    @property
    def header(self) -> bytes:
        return _MAGIC + bytes([self.id_bytes]) + bytes.fromhex(self.dictionary_hash)

    def compressor(self, level: int) -> zstandard.ZstdCompressor:
        # Omit the dictionary ID because the shard header already identifies the dictionary.
        return zstandard.ZstdCompressor(
            level, self._loaded(), write_checksum=True, write_dict_id=False
        )

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(self._loaded())

    def _loaded(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


class _TokenSerializer:
    """Serializes each text's token IDs and an EOS token, using the narrowest width that fits the vocabulary."""

    def __init__(
        self, definition: str, end_id: int, by_word: bool, id_bytes: int
    ) -> None:
        encoder = Encoder(definition)
        if by_word and not encoder.works_by_word():
            raise SettingsError(
                "by_word needs a tokenizer that ignores case and spacing and splits off punctuation"
            )
        self._encode = encoder.encode_words if by_word else encoder.encode
        self._end_id = end_id
        self._id_type = f"<u{id_bytes}"

    def __call__(self, texts: pa.Array) -> list[bytes]:
        ids, offsets = self._encode(texts)
        ids_with_eos = np.insert(ids.astype(self._id_type), offsets[1:], self._end_id)
        return [
            ids_with_eos[start:end].tobytes()
            for start, end in pairwise((offsets + np.arange(len(offsets))).tolist())
        ]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    by_word: bool = False,
    compression: Compression = Compression(),
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the IDs to ``folder``, which must be new or empty.

    Each row becomes one document; a null or empty text contains only the EOS token. Null document IDs sort last, and
    ties are broken by a hash of the text. Other columns are ignored, and empty input produces files with no
    documents. See ``tokenize_and_chunk`` for ``tokenizer_file`` and ``by_word``.
    """
    spark = docs.sparkSession
    if files.children(spark, folder):
        raise SettingsError(f"{folder} is not empty; token files are never overwritten")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    location = _resolve_location(spark, folder)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else 4
    )

    def create_serializer() -> _TokenSerializer:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _TokenSerializer(definition, end_id, by_word, id_bytes)

    text = F.make_valid_utf8(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    sampled_texts, estimated_bytes = _sample_texts(texts, compression)
    codec = FrameCodec(
        id_bytes, _train_dictionary(create_serializer()(sampled_texts), compression)
    )
    fs, path = FileSystem.from_uri(location)
    fs.create_dir(f"{path}/shards")
    with fs.open_output_stream(f"{path}/dictionary.bin") as stream:
        stream.write(codec.dictionary)

    n_shards = estimated_bytes // compression.shard_text_bytes + 1
    get_serializer = once_per_worker(spark, create_serializer)
    sort_keys = [F.col("id").asc_nulls_last(), F.col("tie")]
    partitioned = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange(
        n_shards, *sort_keys
    )
    shard_index = map_batches(
        partitioned.sortWithinPartitions(*sort_keys).select(
            "id", "text", F.spark_partition_id().alias("part")
        ),
        lambda batches: _write_shard(
            batches, location, get_serializer(), codec, compression.level
        ),
        f"id {get_column_type(texts, 'id')}, part int, shard string, offset bigint, size bigint, start bigint, end bigint",
    )
    with working_tables(spark):
        _with_global_offsets(stored(shard_index), n_shards).write.parquet(
            f"{folder}/index"
        )
    manifest = {
        "dictionary_sha256": codec.dictionary_hash,
        "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
        "id_bytes": id_bytes,
        "end_id": end_id,
    }
    files.write_json(spark, f"{folder}/manifest.json", manifest)


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32).

    If ``doc_ids`` is given, reads only the frames for the IDs in its first column, skipping unknown IDs. Raises an
    error if the files are incomplete or corrupt, or if a shard or the manifest references a different dictionary.
    """
    manifest = files.read_json(
        spark, f"{folder}/manifest.json", "the manifest of the token files"
    )
    location = _resolve_location(spark, folder)
    fs, path = FileSystem.from_uri(location)
    with fs.open_input_stream(f"{path}/dictionary.bin") as stream:
        codec = FrameCodec(manifest["id_bytes"], stream.read())
    if codec.dictionary_hash != manifest["dictionary_sha256"]:
        raise DataQualityError(
            f"the dictionary in {folder} is not the one that its manifest names"
        )
    index = spark.read.parquet(f"{folder}/index")
    if doc_ids is not None:
        index = join_lookup(
            index, doc_ids.select(doc_ids[0].alias("id")), ["id"], "left_semi"
        )
        index = index.sortWithinPartitions("shard", "offset")
    schema = f"doc_id {get_column_type(index, 'id')}, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        index, lambda batches: _read_frames(batches, location, codec), schema
    )


def _resolve_location(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` with Spark's Hadoop configuration and return an Arrow-compatible URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )
    return re.sub("^s3[an]:", "s3:", uri)


def _sample_texts(texts: DataFrame, compression: Compression) -> tuple[pa.Array, int]:
    """Return the short texts from a bounded random sample, and the estimated corpus size in bytes."""
    n_docs = texts.count()
    # Prefilter to about twice the sample size so little data is transferred, regardless of the number of tasks.
    fraction = min(2 * compression.sample_docs / max(n_docs, 1), 1)
    sample = (
        texts.withColumn(
            "draw", F.pmod(F.xxhash64("id", "text"), F.lit(_SAMPLING_RANGE))
        )
        .filter(F.col("draw") < fraction * _SAMPLING_RANGE)
        .withColumn("size", F.octet_length("text"))
        .select(
            "draw",
            "size",
            F.when(F.col("size") <= compression.sample_doc_bytes, F.col("text")).alias(
                "text"
            ),
        )
        .orderBy("draw")
        .limit(compression.sample_docs)
        .toArrow()
    )
    mean_size = sample["size"].to_numpy().sum(dtype=np.int64) / max(len(sample), 1)
    return sample["text"].combine_chunks().drop_null(), int(mean_size * n_docs)


def _train_dictionary(samples: list[bytes], compression: Compression) -> bytes:
    """Train a zstandard dictionary on the samples, or return empty bytes if there is not enough training data."""
    dictionary_size = min(compression.dictionary_bytes, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(
            dictionary_size, samples, k=256, d=8, level=compression.level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shard(
    batches: Batches,
    location: str,
    serialize: _TokenSerializer,
    codec: FrameCodec,
    level: int,
) -> Batches:
    """Write a sorted partition as one shard and yield its index rows, with shard-relative token offsets."""
    batch_slices, (fs, path) = slices(batches), FileSystem.from_uri(location)
    if (batch := next(batch_slices, None)) is None:
        return
    shard_name = f"{batch['part'][0].as_py():08d}-{uuid.uuid4().hex}.tokens"
    compressor = codec.compressor(level)
    with fs.open_output_stream(f"{path}/shards/{shard_name}") as stream:
        n_bytes, n_tokens = stream.write(codec.header), 0
        while batch is not None:
            documents = serialize(batch["text"])
            frames = list(map(compressor.compress, documents))
            stream.write(b"".join(frames))
            byte_offsets = n_bytes + lengths_to_offsets(list(map(len, frames)))
            token_offsets = (
                n_tokens
                + lengths_to_offsets(list(map(len, documents))) // codec.id_bytes
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "part": batch["part"],
                    "shard": pa.repeat(shard_name, len(batch)),
                    "offset": byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                    "start": token_offsets[:-1],
                    "end": token_offsets[1:],
                }
            )
            n_bytes, n_tokens, batch = (
                byte_offsets[-1],
                token_offsets[-1],
                next(batch_slices, None),
            )


def _with_global_offsets(shard_index: DataFrame, n_shards: int) -> DataFrame:
    """Return the index with ``start`` converted to a global token offset, partitioned to write one file per shard."""
    shard_totals = shard_index.groupBy("part").agg(*aliased_columns(total="max(end)"))
    running_totals = with_running_totals(shard_totals, [], ["part"], {"up_to": "total"})
    sorted_index = (
        shard_index.join(running_totals, "part")
        .repartitionById(n_shards, "part")
        .sortWithinPartitions("offset")
    )
    return sorted_index.selectExpr(
        "id", "shard", "offset", "size", "start + up_to - total AS start"
    )


def _read_frames(batches: Batches, location: str, codec: FrameCodec) -> Batches:
    """Yield the documents for the given index rows, coalescing adjacent frames into a single read."""
    (fs, path), decompressor = FileSystem.from_uri(location), codec.decompressor()
    for batch in batches:
        for run_start, run_end in runs(
            batch["shard"].dictionary_encode().indices.to_numpy()
        ):
            with fs.open_input_file(
                f"{path}/shards/{batch['shard'][run_start]}"
            ) as shard:
                if shard.read(len(codec.header)) != codec.header:
                    raise DataQualityError(
                        f"the shard {batch['shard'][run_start]} was written with another dictionary"
                    )
                for rows in _group_adjacent_frames(batch[run_start:run_end]):
                    offsets = lengths_to_offsets(rows["size"].to_numpy()).tolist()
                    frames = memoryview(
                        shard.read_at(offsets[-1], rows["offset"][0].as_py())
                    )
                    documents = [
                        decompressor.decompress(frames[start:stop])
                        for start, stop in pairwise(offsets)
                    ]
                    ids = [
                        np.frombuffer(document, f"<u{codec.id_bytes}").astype("<u4")
                        for document in documents
                    ]
                    columns = [
                        rows["id"],
                        rows["start"],
                        list(map(len, ids)),
                        [tokens.tobytes() for tokens in ids],
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )


def _group_adjacent_frames(rows: pa.RecordBatch) -> Batches:
    """Split one shard's index rows into size-bounded groups of contiguous frames."""
    offsets = rows["offset"].to_numpy()
    sizes = rows["size"].to_numpy()
    is_group_start = np.r_[
        True,
        (offsets[1:] != (offsets + sizes)[:-1])
        | (np.diff(offsets // SLICE_BYTES) != 0),
    ]
    return (rows[start:end] for start, end in runs(np.cumsum(is_group_start)))
