"""Tests for each pipeline stage, including edge-case rows, and for the schemas of the table-level queries."""

from collections import Counter
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.accumulators import AddingAccumulatorParam

import corpus_pipeline
from funnelcast.llm import batches, jaccard, quality, queries, shingles, tokenizing
from funnelcast.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from funnelcast.runtime import map_concurrently, stored
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.samples import CLASHING_COLUMNS, edge_case_documents, split_words

COLUMNS = {
    "pii_surrogates": "doc_id bigint, text string, n_entities int",
    "jaccard_join": "doc_id bigint, n_shingles bigint, component_id bigint",
    "embedding_dedup": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "secret_scan": "doc_id bigint, text string, n_secrets int",
    "html_main_text": "page_id bigint, url string, text string, n_chars bigint",
    "language_model_scores": (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double"
    ),
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "best_fit_packing": "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint",
    "embedding_neighbours": "query_id bigint, rank int, vec_id bigint, score double",
    "quality_scores": "doc_id bigint, held_out boolean, score double, predicted int",
}
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Fake credential, used only for testing.
SECRET = "5d41402abc4b2a76b9719d911017c592ae3f08c1"


def assign_fold(doc_id, n_folds):
    return crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def results(spark, small_tables, tmp_path_factory):
    """Run the queries and stages, injecting edge cases, extra columns, a secret and a near-duplicate for the stages."""
    rows = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    labels = pq.read_table(f"{small_tables}/labels.parquet").to_pylist()
    good_doc = max(
        (rows[label["doc_id"]] for label in labels if label["quality"]),
        key=lambda row: row["n_chars"],
    )
    rows += [
        good_doc | {"doc_id": 5000},
        *(
            dict(zip(("doc_id", "text", "source"), row))
            for row in edge_case_documents()
        ),
    ]
    good_doc["text"] += f' token = "{SECRET}"'
    table = pa.Table.from_pylist(
        [row | dict.fromkeys(CLASHING_COLUMNS, "extra") for row in rows]
    )

    def write_corpus(documents, label_rows=labels):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        pq.write_table(pa.Table.from_pylist(label_rows), corpus_dir / "labels.parquet")
        pq.write_table(documents, corpus_dir / "documents.parquet")
        return str(corpus_dir)

    full_dir = write_corpus(table)
    empty_dir = write_corpus(table[:0])

    held_out_labels = [
        label for label in labels if assign_fold(label["doc_id"], 3) == 1
    ]
    held_out_dir = write_corpus(
        pq.read_table(f"{small_tables}/documents.parquet"), held_out_labels
    )

    def collect_stage_outputs():
        docs = queries.read_table(spark, full_dir, "documents")
        outputs = {}
        for name, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, full_dir))
            outputs[name] = docs.collect()
        return outputs

    actions = {
        "stages": collect_stage_outputs,
        "empty": lambda: corpus_pipeline.run(spark, empty_dir).collect(),
    }
    actions["unlearnable"] = lambda: queries.quality_scores(
        spark, held_out_dir
    ).collect()
    actions |= {
        name: lambda name=name: stored(getattr(queries, name)(spark, small_tables))
        for name in COLUMNS
    }
    return map_concurrently(actions, lambda name: actions[name]()) | {
        "labels": labels,
        "good": good_doc,
        "table": table,
    }


@pytest.mark.parametrize("name", COLUMNS)
def test_query_has_expected_schema(results, name):
    assert (
        ", ".join(map(" ".join, results[name].dtypes)).startswith(COLUMNS[name])
        and results[name].count() >= 50
    )


def test_held_out_rows_are_excluded_from_training(results):
    lm_scores = results["language_model_scores"].collect()
    quality_scores = results["unlearnable"]
    assert all(row.held_out == (assign_fold(row.doc_id, 10) == 0) for row in lm_scores)
    assert {row.train_tokens for row in lm_scores} == {
        sum(row.n_tokens for row in lm_scores if not row.held_out)
    }
    assert {row.held_out for row in lm_scores if row.n_known < row.n_tokens} == {True}
    assert all(
        row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in quality_scores
    )
    assert {(row.score, row.predicted) for row in quality_scores} == {(0.5, 1)}


def test_near_duplicate_groups_match_reference_sql(results, small_tables):
    with connect_duckdb(small_tables) as connection:
        assert_same_rows(
            results["jaccard_join"].toArrow(),
            connection.sql(NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table(),
        )


def test_drops_low_quality_and_duplicate_docs_and_redacts_secrets(results):
    after_quality, after_join, after_scan, *_ = results["stages"].values()
    retained_ids = {row.doc_id for row in after_quality}
    assert all(
        (label["doc_id"] in retained_ids) == label["quality"]
        for label in results["labels"]
    )
    assert 5000 in retained_ids and 5000 not in {row.doc_id for row in after_join}
    assert Counter(row.doc_id for row in after_scan) == Counter(
        row.doc_id for row in after_join
    )
    (redacted,) = (row for row in after_scan if row.doc_id == results["good"]["doc_id"])
    assert redacted.text == results["good"]["text"].replace(SECRET, "<SECRET>")
    assert redacted.n_chars == len(redacted.text)


def test_packs_every_sampled_copy(results):
    *doc_outputs, pieces = results["stages"].values()
    assert all(
        list(rows[0].asDict()) == results["table"].column_names for rows in doc_outputs
    )
    copies = Counter(row.doc_id for row in doc_outputs[-1])
    assert (
        Counter(piece.doc_id for piece in pieces if piece.piece == 0) == copies
        and max(copies.values()) > 1
    )
    assert (
        all(split_words(row.text) for row in doc_outputs[-1]) and results["empty"] == []
    )


@pytest.mark.parametrize(
    "name", ["quality_classifier", "jaccard_join", "source_mix", "best_fit_packing"]
)
def test_stage_limits_arrow_batch_size(spark, monkeypatch, tmp_path, name):
    batch_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    original_slices = batches.slices

    def spy_slices(input_batches, column="text"):
        for batch in input_batches:
            batch_sizes.add([batch.nbytes])
            yield from original_slices([batch], column)

    for module in (batches, jaccard, quality, shingles, tokenizing):
        monkeypatch.setattr(module, "slices", spy_slices)
    pq.write_table(
        pa.table({"doc_id": range(1200), "quality": [1] * 1200}),
        tmp_path / "labels.parquet",
    )
    text_expr = "repeat(repeat('x', 99) || id || ' ', 100) AS text"
    docs = spark.range(0, 1200, 1, 1).selectExpr(
        "id AS doc_id", text_expr, "'web' AS source"
    )
    original_limit = spark.conf.get(MAX_BATCH_BYTES_CONF)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert {row.doc_id for row in result.select("doc_id").collect()} == set(range(1200))
    assert (
        sum(batch_sizes.value) > 1200 * 10_000
        and max(batch_sizes.value) < 2 * batches.SLICE_BYTES
    )
    assert spark.conf.get(MAX_BATCH_BYTES_CONF) == original_limit
