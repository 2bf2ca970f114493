"""Pairwise feature interaction strengths, based on exact Shapley interaction values.

Each row has thousands of feature pairs, so values are pre-aggregated within each task and never exploded into rows.
"""

from collections import Counter
from functools import cache, partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelcast.functions.sql import aliased_columns, rounded_sort_key
from funnelcast.models.bundle import ModelBundles
from funnelcast.models.forest import Forest
from funnelcast.models.scoring import build_input_matrix, select_model_inputs
from funnelcast.runtime import Batches, map_batches

_PAIR_KEYS = ["model_name", "feature_a", "feature_b"]
_BATCH_SIZE = 4096


def compute_interaction_strengths(df: DataFrame, bundles: ModelBundles) -> DataFrame:
    """Compute the weighted mean absolute interaction per model and feature pair, ranking pairs of distinct features."""
    inputs_df = select_model_inputs(df, bundles, ["model_name", "sample_weight"])
    schema = "model_name string, feature_a string, feature_b string, absolute double, weight double"
    order_by = f"feature_a = feature_b, {rounded_sort_key('mean_abs_interaction')} DESC, feature_a, feature_b"
    rank_expr = f"row_number() OVER (PARTITION BY model_name ORDER BY {order_by})"
    return (
        map_batches(inputs_df, partial(_compute_partial_sums, bundles=bundles), schema)
        .groupBy(*_PAIR_KEYS)
        .agg(*aliased_columns(mean_abs_interaction="sum(absolute) / sum(weight)"))
        .selectExpr("*", f"IF(feature_a = feature_b, NULL, {rank_expr}) AS rank")
    )


def _compute_partial_sums(batches: Batches, bundles: ModelBundles) -> Batches:
    get_forest = cache(lambda name: Forest(bundles[name]))
    sums = Counter()
    total_weights = Counter()
    for batch in batches:
        for name, bundle in bundles.items():
            model_batch = batch.filter(pc.equal(batch["model_name"], name))
            for chunk in (
                model_batch.slice(start, _BATCH_SIZE)
                for start in range(0, len(model_batch), _BATCH_SIZE)
            ):
                weight = chunk["sample_weight"].to_numpy()
                total_weights[name] += weight.sum()
                for pair, values in (
                    get_forest(name)
                    .interactions(build_input_matrix(chunk, bundle))
                    .items()
                ):
                    feature_a, feature_b = sorted(
                        bundle.features[index] for index in pair
                    )
                    sums[name, feature_a, feature_b] += (np.abs(values) * weight).sum()
    for name, weight in total_weights.items():
        pairs = [
            (name, *pair)
            for pair in combinations_with_replacement(sorted(bundles[name].features), 2)
        ]
        records = [
            {
                **dict(zip(_PAIR_KEYS, pair)),
                "absolute": float(sums[pair]),
                "weight": weight,
            }
            for pair in pairs
        ]
        yield from pa.Table.from_pylist(records).to_batches()
