"""Queries that run each operator with production parameters on its full table in a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.functions.numeric import double
from funnelcast.functions.sql import array_of
from funnelcast.llm.bit_codes import build_code_index, nearest_neighbours
from funnelcast.llm.jaccard import jaccard_groups
from funnelcast.llm.lexical_search import build_search_index, search
from funnelcast.llm.main_text import extract_main_text
from funnelcast.llm.mixing import assign_round_robin_weights, plan_mix
from funnelcast.llm.packing import pack_pieces
from funnelcast.llm.pivot_index import embedding_groups
from funnelcast.llm.quality import train_quality_model, with_quality_score
from funnelcast.llm.secret_scan import redact_secrets, train_secret_forest
from funnelcast.llm.starter_findings import generate_synthetic_findings
from funnelcast.llm.suffix_tree import fit_suffix_tree, score_texts
from funnelcast.llm.surrogates import replace_personal_data
from funnelcast.llm.token_files import read_token_files, write_token_files
from funnelcast.llm.tokenizing import tokenize_and_chunk
from funnelcast.llm.whitening import (
    fit_whitening,
    identity_error,
    is_finite,
    with_whitened_vectors,
)
from funnelcast.runtime import scratch_path, stored, working_tables

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.funnelcast.surrogates.secret"
PUBLIC_TRIAL_KEY = "not-a-secret"
SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 0
QUALITY_THRESHOLD = 0.5
TOKEN_FILE_EOD_TOKEN_ID = 2
WHITENED_COMPONENTS = 16
# Embeddings are quantised to integers before whitening, using this scale (steps per unit) and zero point.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their positions.

    The key comes from the session's ``SURROGATE_KEY_SETTING``. Set it for real data: the fallback is public.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_TRIAL_KEY)
    pseudonymized_df = replace_personal_data(
        read_table(spark, data_dir, "documents"), key
    )
    return pseudonymized_df.selectExpr(
        "doc_id", "text", "size(entities) AS n_entities", "entities"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.75."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings at a cosine similarity of 0.98 or more, and keep the first of each group."""
    return embedding_groups(
        read_table(spark, data_dir, "embeddings"), label_column="label"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact credentials from each document and report each candidate's classification. Uses ``source`` as the path."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    redacted_df = redact_secrets(
        read_table(spark, data_dir, "documents"), forest, path_column="source"
    )
    return redacted_df.selectExpr(
        "doc_id",
        "text",
        "size(filter(findings, f -> f.is_secret)) AS n_secrets",
        "findings",
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=10)
    tree = fit_suffix_tree(docs.filter(~is_held_out))
    train_tokens = F.lit(tree.n_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in a data mix that weights sources 1, 2, 3, 1 and so on in name order."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        "mix.size * mix.copies AS taken",
        "mix.copies",
        "source",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences using best-fit bin packing."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with its tokens replaced by a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, EOD_TOKEN_ID, by_word=True
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    neighbours_df = nearest_neighbours(
        build_code_index(embeddings_df), embeddings_df.filter("vec_id % 100 = 0"), k=10
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return with_quality_score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 for each benchmark item, to check for benchmark contamination."""
    index = build_search_index(read_table(spark, data_dir, "documents"))
    hits_df = search(
        index, read_table(spark, data_dir, "benchmark"), k=10, id_column="item_id"
    )
    return hits_df.withColumnRenamed("query_id", "item_id")


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each embedding to an integer grid and return its first 16 whitened coordinates, one per row.

    The fit uses the ``n`` distinct grid points, so duplicates do not bias the components. ``explained`` is a
    component's explained variance ratio, and ``identity_error`` is measured on the whitened points. ``deviation`` is
    exactly n squared times a point's squared distance from the mean, or null on 64-bit overflow. A vector is dropped
    if it is null, contains a null, non-finite or out-of-range element, or does not have the common dimension.
    """
    in_range = f"abs({GRID_STEPS} * double(entry)) < {double(2**62)}"
    quantized = (
        f"IF({in_range}, floor({GRID_STEPS} * double(entry)) + {GRID_ORIGIN}, NULL)"
    )
    embeddings_df = read_table(spark, data_dir, "embeddings")
    points_df = embeddings_df.selectExpr(
        "vec_id", f"transform(embedding, entry -> {quantized}) AS point"
    )
    with working_tables(spark):
        distinct_df = stored(
            points_df.select("point").distinct().filter(is_finite(F.col("point")))
        )
        whitening = fit_whitening(distinct_df, "point", WHITENED_COMPONENTS)
        error = identity_error(distinct_df, whitening, "point")
        exploded_df = distinct_df.filter(F.size("point") == len(whitening.mean)).select(
            F.posexplode("point")
        )
        totals = [
            total
            for _, total in sorted(
                exploded_df.groupBy("pos").agg(F.try_sum("col")).collect()
            )
        ]
    sums = array_of(
        ("NULL" if total is None else f"{total}L" for total in totals), "BIGINT"
    )
    diffs = f"zip_with(point, {sums}, (entry, total) -> try_subtract(try_multiply({whitening.n}L, entry), total))"
    deviation = f"aggregate({diffs}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap))) AS deviation"
    return (
        with_whitened_vectors(
            points_df.selectExpr("*", deviation), whitening, "point", "coordinates"
        )
        .selectExpr(
            "vec_id", "deviation", "posexplode(coordinates) AS (place, whitened)"
        )
        .selectExpr(
            "vec_id",
            "place + 1 AS component",
            f"{whitening.n}L AS n",
            "deviation",
            "whitened",
            f"get({array_of(map(double, whitening.explained), 'DOUBLE')}, place) AS explained",
            f"{double(error)} AS identity_error",
        )
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files to shared storage, then read back each document's position and checksum.

    The tokenizer directory comes from the ``TOKENIZER_DIR`` environment variable.
    """
    output_dir = scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        TOKEN_FILE_EOD_TOKEN_ID,
        by_word=True,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
