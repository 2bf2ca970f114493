"""Secret detection and redaction: broad regexes find candidates, and a random forest filters out false positives.

The forest is trained with MLlib on labelled findings. Its trees are then evaluated in SQL, so a scan is a single
projection of built-in functions, with no shuffle and no Python on the executors.
"""

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from funnelcast.functions.numeric import double
from funnelcast.functions.sql import array_of, quote
from funnelcast.llm.lookups import unused_column_name
from funnelcast.llm.rewriting import interleave, let, piece_end_offsets
from funnelcast.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    INNER_CANDIDATE_PATTERN,
    VALUE_PREFIX_PATTERN,
    feature_array,
)
from funnelcast.runtime import stored, temporary_folder
from funnelcast.sources.schemas import identifier


class TreeNode(NamedTuple):
    """A decision tree node. ``share`` is its fraction of positive training rows. A leaf's children point to itself."""

    share: float
    left: int
    right: int
    feature: int = 0
    threshold: float = 0.0


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as a flat list of nodes and the index of each tree's root."""

    nodes: tuple[TreeNode, ...]
    roots: tuple[int, ...]
    depth: int

    def probability(self, features: str) -> str:
        """Build SQL that scores a feature array as the mean ``share`` of the leaves it reaches."""
        columns = {
            name: [getattr(node, name) for node in self.nodes]
            for name in TreeNode._fields
        }
        schema = "share array<double>, left array<int>, right array<int>, feature array<int>, threshold array<double>"
        goes_left = "_features[_nodes.feature[_node]] <= _nodes.threshold[_node]"
        next_node = f"(_node, _level) -> if({goes_left}, _nodes.left[_node], _nodes.right[_node])"
        tree_score = (
            f"_nodes.share[aggregate(sequence(1, {self.depth}), _root, {next_node})]"
        )
        total_score = f"aggregate({array_of(map(str, self.roots), 'INT')}, 0d, (_sum, _root) -> _sum + {tree_score})"
        node_table = f"from_json({quote(json.dumps(columns))}, '{schema}')"
        return let(
            f"{total_score} / {len(self.roots)}", _features=features, _nodes=node_table
        )


def train_secret_forest(
    findings: DataFrame,
    n_trees: int = 25,
    max_depth: int = 9,
    max_findings: int = 50_000,
    seed: int = 0,
) -> SecretForest:
    """Train on rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``; see ``review_findings``.

    Up to ``max_findings`` rows are sampled by hash, so training is reproducible on any cluster. Rows with a null
    value or label are ignored. If no rows remain, the forest has no basis for rejecting a candidate and
    classifies every one as a secret.
    """
    text_columns = ["value", "before", "after", "path"]
    labelled = findings.filter("value IS NOT NULL AND is_secret IS NOT NULL")
    sampled = labelled.orderBy(
        F.xxhash64(F.lit(seed), *text_columns), "is_secret"
    ).limit(max_findings)
    examples = stored(
        sampled.selectExpr(
            f"{feature_array(*text_columns)} AS features",
            "double(int(is_secret)) AS label",
        )
    )
    if len(labels := examples.select("label").distinct().collect()) < 2:
        return SecretForest(
            (TreeNode(labels[0].label if labels else 1.0, 0, 0),), roots=(0,), depth=1
        )
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    model = classifier.fit(
        examples.withColumn("features", array_to_vector("features")).coalesce(1)
    )
    with temporary_folder(findings.sparkSession, "forest") as model_dir:
        model.save(model_dir)
        node_rows = findings.sparkSession.read.parquet(f"{model_dir}/data").collect()
    node_indices = {
        (tree_id, node.id): index for index, (tree_id, node) in enumerate(node_rows)
    }
    nodes = tuple(
        _build_tree_node(tree_id, node, node_indices) for tree_id, node in node_rows
    )
    return SecretForest(
        nodes, tuple(node_indices[tree_id, 0] for tree_id in range(n_trees)), max_depth
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    text_column: str = "text",
    path_column: str | None = None,
    threshold: float = 0.5,
    marker: str = "<SECRET>",
    name: str = "findings",
) -> DataFrame:
    """Scan the full text and replace every candidate scoring at least ``threshold`` with ``marker``.

    Adds the column ``name`` with each candidate's zero-based ``start`` and ``length`` in the original text, its
    ``score``, and an ``is_secret`` flag. Every row is kept and scored independently. Null, empty and secret-free
    texts are unchanged, and a null path carries no signal. Other columns are preserved, but an existing ``name``
    column is overwritten. Empty input returns an empty DataFrame.
    """
    is_secret = f"_found.score >= {double(threshold)}"
    classified = f"transform(_candidates, _found -> struct(_found.start, _found.length, _found.score, {is_secret}))"
    replacements = f"transform(_candidates, _found -> _found.lead || if({is_secret}, {quote(marker)}, _found.value))"
    result_sql = f"struct(if(size(_candidates) > 0, {interleave('_gaps', replacements)}, _text) AS text, {classified} AS findings)"
    scan_column = unused_column_name(docs, "_scan")
    findings = F.col(scan_column)["findings"].cast(
        "array<struct<start: int, length: int, score: double, is_secret: boolean>>"
    )
    scanned = docs.withColumn(
        scan_column, F.expr(_scan(result_sql, forest, text_column, path_column))
    )
    return scanned.withColumns(
        {text_column: F.col(scan_column)["text"], name: findings}
    ).drop(scan_column)


def review_findings(
    docs: DataFrame,
    forest: SecretForest,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Return one row per candidate, with its plaintext value and context. Add ``is_secret`` to train on them."""
    candidates = F.expr(_scan("_candidates", forest, text_column, path_column))
    return docs.select(id_column, F.inline(candidates)).drop("lead")


def _scan(
    result_sql: str, forest: SecretForest, text_column: str, path_column: str | None
) -> str:
    """Wrap ``result_sql`` so it can reference ``_text``, its scored ``_candidates``, and the ``_gaps`` around them."""
    # A quoted value takes the maximum score of its parts, so harmless words around a secret cannot hide it.
    inner_candidate = let(
        f"struct(_inner AS value, right(_before || substring_index(_value, _inner, 1), {CONTEXT_CHARS}) AS before)",
        _inner=f"regexp_replace(_found, {VALUE_PREFIX_PATTERN}, '')",
    )
    quoted_value = "if(right(_lead, 1) IN (char(34), char(39)), _value, '')"
    inner_candidates = f"transform(array_remove(regexp_extract_all({quoted_value}, {INNER_CANDIDATE_PATTERN}, 0), _value), _found -> {inner_candidate})"
    parts = (
        f"concat(array(struct(_value AS value, _before AS before)), {inner_candidates})"
    )
    features = feature_array("_part.value", "_part.before", "_after", "_row.path")
    # Collapse alignment whitespace so it does not push the variable name out of the context window.
    normalized_prefix = "regexp_replace(_lead, '[ \\t]+', ' ')"
    candidate = let(
        f"""struct(
            _ends[_at] - length(_value) AS start, length(_value) AS length, _lead AS lead, _value AS value,
            _before AS before, _after AS after, _row.path AS path,
            array_max(transform({parts}, _part -> {forest.probability(features)})) AS score
        )""",
        # For a password in a URL, the prefix is just the colon, regardless of how the password starts.
        _lead=f"if(_match LIKE ':%' AND _gaps[_at + 1] LIKE '@%', ':', regexp_extract(_match, {VALUE_PREFIX_PATTERN}, 0))",
        _value="substr(_match, length(_lead) + 1)",
        _before=f"right(concat_ws('', get(_matches, _at - 1), _gaps[_at], {normalized_prefix}), {CONTEXT_CHARS})",
        _after=f"left(_gaps[_at + 1], {CONTEXT_CHARS})",
    )
    path = identifier(path_column) if path_column else "NULL"
    return let(
        result_sql,
        _row=f"struct(string({identifier(text_column)}) AS text, string({path}) AS path)",
        _text="_row.text",
        _matches=f"regexp_extract_all(coalesce(_text, ''), {CANDIDATE_PATTERN}, 0)",
        _gaps=f"if(size(_matches) > 0, split(_text, {CANDIDATE_PATTERN}), array())",
        _ends=piece_end_offsets("_gaps", "_matches"),
        _candidates=f"transform(_matches, (_match, _at) -> {candidate})",
    )


def _build_tree_node(
    tree_id: int, node: Row, node_indices: dict[tuple[int, int], int]
) -> TreeNode:
    positive_rate = node.impurityStats[1] / sum(node.impurityStats)
    if node.leftChild < 0:
        return TreeNode(
            positive_rate,
            node_indices[tree_id, node.id],
            node_indices[tree_id, node.id],
        )
    children = (
        node_indices[tree_id, node.leftChild],
        node_indices[tree_id, node.rightChild],
    )
    return TreeNode(
        positive_rate,
        *children,
        node.split.featureIndex,
        node.split.leftCategoriesOrThreshold[0],
    )
