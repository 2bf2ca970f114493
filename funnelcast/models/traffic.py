"""Build a table of model bundle nodes with per-node row counts and missing-feature counts.

Each task pre-aggregates its rows for all nodes, so shuffle size scales with tasks and nodes rather than rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelcast.functions.sql import sums
from funnelcast.models.bundle import NODE_SCHEMA, ModelBundle, ModelBundles
from funnelcast.models.forest import goes_left, build_left_category_mask
from funnelcast.models.scoring import build_input_matrix, select_model_inputs
from funnelcast.runtime import Batches, create_local_df, map_batches, once_per_worker

_NODE_KEYS = ["model_name", "tree_id", "node_id"]
_COUNT_COLUMNS = ["n_rows", "n_missing"]


def count_rows_per_node(df: DataFrame, bundles: ModelBundles) -> DataFrame:
    """Return one row per node, with the number of the model's input rows that reach it in ``n_rows``.

    ``n_missing`` counts those rows whose split feature is missing, and is 0 for leaf nodes.
    """
    get_bundles = once_per_worker(df.sparkSession, lambda: bundles)

    def count_partition(batches: Batches) -> Batches:
        totals = {
            name: np.zeros((2, len(bundle.nodes)), np.int64)
            for name, bundle in get_bundles().items()
        }
        for batch in batches:
            for name, bundle in get_bundles().items():
                totals[name] += _count_node_visits(
                    bundle,
                    build_input_matrix(
                        batch.filter(pc.equal(batch["model_name"], name)), bundle
                    ),
                )
        for name, bundle in get_bundles().items():
            tree_ids, node_ids, *_ = zip(*bundle.nodes)
            yield pa.record_batch(
                [[name] * len(node_ids), tree_ids, node_ids, *totals[name]],
                [*_NODE_KEYS, *_COUNT_COLUMNS],
            )

    schema = "model_name string, tree_id bigint, node_id bigint, n_rows bigint, n_missing bigint"
    partial_counts = map_batches(
        select_model_inputs(df, bundles, ["model_name"]), count_partition, schema
    )
    node_records = [
        {"model_name": name, **node._asdict()}
        for name, bundle in bundles.items()
        for node in bundle.nodes
    ]
    nodes = create_local_df(
        df.sparkSession, node_records, f"model_name string, {NODE_SCHEMA}"
    )
    return nodes.join(
        partial_counts.groupBy(*_NODE_KEYS).agg(*sums(*_COUNT_COLUMNS)),
        _NODE_KEYS,
        "left",
    ).fillna(0, _COUNT_COLUMNS)


def _count_node_visits(bundle: ModelBundle, inputs: np.ndarray) -> np.ndarray:
    node_indices = {
        (node.tree_id, node.node_id): index for index, node in enumerate(bundle.nodes)
    }
    counts = np.zeros((2, len(node_indices)), np.int64)
    missing_mask = np.isnan(inputs)
    root_mask = np.ones(inputs.shape[1], bool)
    stack = [
        (index, root_mask)
        for (_, node_id), index in node_indices.items()
        if node_id == 0
    ]
    while stack:
        index, row_mask = stack.pop()
        node, counts[0, index] = bundle.nodes[index], np.count_nonzero(row_mask)
        if node.feature is not None:
            feature_index = bundle.features.index(node.feature)
            counts[1, index] = np.count_nonzero(row_mask & missing_mask[feature_index])
            left_mask = goes_left(
                node, inputs[feature_index], build_left_category_mask(node, bundle)
            )
            stack.append(
                (node_indices[node.tree_id, node.left_id], row_mask & left_mask)
            )
            stack.append(
                (node_indices[node.tree_id, node.right_id], row_mask & ~left_mask)
            )
    return counts
