"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All but the last preserve the document schema. Each result is checkpointed to Parquet and read back, so losing
an executor only recomputes the current stage. A checkpoint is deleted once the next stage has written its own, so
the shared directory holds at most two stages' results.

All stages share the same executors and Python workers, which retain the memory allocated for their largest batch.
Every stage therefore sends rows to Python in small batches.

Every stage processes texts without truncation, accepts nulls in any column, and returns no rows for empty input.
All but the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm.batches import in_small_batches
from funnelcast.llm.jaccard import drop_near_duplicates
from funnelcast.llm.lookups import unused_column_name
from funnelcast.llm.mixing import assign_round_robin_weights, mix_sources
from funnelcast.llm.quality import train_quality_model, with_quality_score
from funnelcast.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    read_table,
    sequence_layout,
)
from funnelcast.llm.secret_scan import redact_secrets, train_secret_forest
from funnelcast.llm.starter_findings import generate_synthetic_findings
from funnelcast.runtime import stores_result


@in_small_batches
@stores_result
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table.

    Null or empty text is scored by the intercept alone, and duplicate rows score the same. With no labels, all rows are kept.
    The result is materialized so that scoring runs here in small batches, not at the downstream reader's batch size.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    score_col = unused_column_name(docs, "_score")
    return (
        with_quality_score(docs, model, name=score_col)
        .filter(F.col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Null or empty text is never considered a duplicate. See ``drop_near_duplicates`` for duplicate and null ids.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a marker and update ``n_chars`` for modified texts. No documents are dropped.

    Null or empty text is unchanged, a null source provides no signal, and duplicate rows are redacted identically.
    """
    findings_col = unused_column_name(docs, "_findings")
    forest = train_secret_forest(generate_synthetic_findings(spark))
    redacted_df = redact_secrets(docs, forest, path_column="source", name=findings_col)
    has_secret = F.exists(findings_col, lambda finding: finding["is_secret"])
    return redacted_df.withColumn(
        "n_chars", F.when(has_secret, F.length("text")).otherwise(F.col("n_chars"))
    ).drop(findings_col)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep their id.

    Null is treated as its own source, texts without words are dropped, and duplicate rows count separately.
    """
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, including those of repeated documents, a position in a training sequence.

    Null or empty text yields one chunk with only the end-of-document token. Null ids are packed like any other.
    """
    return sequence_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training sequence layout."""
    return _run_stages(STAGES, spark, sf_dir)


@stores_result
def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages recursively and return the last one's result. Its input is an intermediate table of this call."""
    *upstream_stages, (_, last_stage) = stages
    docs = (
        _run_stages(upstream_stages, spark, sf_dir)
        if upstream_stages
        else read_table(spark, sf_dir, "documents")
    )
    return last_stage(spark, docs, sf_dir)
