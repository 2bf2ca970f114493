"""Confidence intervals for quality metrics using the Poisson bootstrap (Chamandy et al., 2012).

A deal's count in each resample is derived from a hash of its id, so all its rows get the same count without a
shuffle, and all resamples are generated in one pass. Resamples are aggregated into a fixed number of score bins
(cells). The binning error is measured on the original sample and corrected, so intervals surround the exact value.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelcast.functions.sql import aliased_columns
from funnelcast.operators.metrics import QUALITY_METRICS, compute_classification_metrics
from funnelcast.operators.ordering import with_running_totals
from funnelcast.runtime import Batches, run_concurrently, map_batches

_METRICS = ["win_rate", *QUALITY_METRICS]
_CELLS_PER_LABEL = 64
_ORIGINAL_SAMPLE_ID = 0
_BATCH_SIZE = 4096

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
# Inverse CDF lookup table that maps a uniform 16-bit value to a Poisson(1) count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


def bootstrap_metric_intervals(
    scored_df: DataFrame, threshold: float, resamples: int, seed: int
) -> DataFrame:
    """Compute each metric's exact ``estimate`` and 95% confidence interval per ``population``.

    Expects a materialised ``scored_df``. Single-class populations are omitted.
    """

    def compute_metrics(
        df: DataFrame, group_cols: list[str], deal_count_expr: str
    ) -> DataFrame:
        metrics_df = compute_classification_metrics(
            df,
            group_cols,
            threshold,
            weight="sample_weight",
            totals={"n_deals": deal_count_expr},
        )
        return metrics_df.filter("roc_auc IS NOT NULL").unpivot(
            [*group_cols, "n_deals"], _METRICS, "metric", "value"
        )

    def compute_resampled_metrics() -> DataFrame:
        sum_weights = partial(
            _sum_cell_weights,
            edges=_compute_cell_edges(scored_df, threshold),
            resamples=resamples,
        )
        columns = ["population", "win_probability", "label_won", "sample_weight"]
        hashed_df = scored_df.selectExpr(
            *columns,
            f"shiftrightunsigned(xxhash64({seed}L, opportunity_id), 1) AS draw",
        )
        schema = "population string, win_probability double, label_won bigint, sample_weight double, resample bigint"
        return compute_metrics(
            map_batches(hashed_df, sum_weights, schema), ["population", "resample"], "0"
        )

    exact_df, resampled_df = run_concurrently(
        lambda: compute_metrics(
            scored_df, ["population"], "int(snapshot_age_days = 0)"
        ),
        compute_resampled_metrics,
    )
    intervals_df = resampled_df.groupBy("population", "metric").agg(
        *aliased_columns(
            in_cells=f"max(value) FILTER (WHERE resample = {_ORIGINAL_SAMPLE_ID})",
            ends=f"percentile(value, array(0.025, 0.975)) FILTER (WHERE resample <> {_ORIGINAL_SAMPLE_ID})",
        )
    )
    bound_exprs = (
        f"least(greatest(ends[{i}] + round(value - in_cells, 12), 0), 1) AS {name}"
        for i, name in enumerate(("low", "high"))
    )
    return exact_df.join(intervals_df, ["population", "metric"]).selectExpr(
        "population", "metric", "n_deals", "value AS estimate", *bound_exprs
    )


def draw_poisson_counts(seeds: np.ndarray, resamples: int) -> np.ndarray:
    """Draw a Poisson(1) count per deal and resample, using vectorised SplitMix64 with one 64-bit seed per deal."""
    bits = seeds.view(np.uint64)[:, None] + _GOLDEN * np.arange(
        math.ceil(resamples / 4), dtype=np.uint64
    )
    bits = (bits ^ bits >> 30) * _MIX_1
    bits = (bits ^ bits >> 27) * _MIX_2
    return _POISSON_LOOKUP[(bits ^ bits >> 31).view(np.uint16)[:, :resamples]]


def _compute_cell_edges(
    scored_df: DataFrame, threshold: float
) -> dict[str, np.ndarray]:
    """Compute lower bin edges per population, including ``threshold``, so each bin has a small share of each label."""
    score_counts_df = scored_df.groupBy("population", "win_probability").agg(
        *aliased_columns(won="sum(label_won)", lost="sum(1 - label_won)")
    )
    running = {"won_up_to": "won", "lost_up_to": "lost"}
    totals = {"all_won": "won", "all_lost": "lost"}
    ranked_df = with_running_totals(
        score_counts_df, ["population"], ["win_probability"], running, totals
    )
    bin_expr = " + ".join(
        f"{_CELLS_PER_LABEL} * ({label}_up_to - {label}) DIV greatest(all_{label}, 1)"
        for label in ("won", "lost")
    )
    edges = defaultdict(lambda: [0.0, threshold])
    for population, _, lower_edge in (
        ranked_df.groupBy("population", *aliased_columns(cell=bin_expr))
        .min("win_probability")
        .collect()
    ):
        edges[population].append(lower_edge)
    return {population: np.unique(bin_edges) for population, bin_edges in edges.items()}


def _sum_cell_weights(
    batches: Batches, edges: dict[str, np.ndarray], resamples: int
) -> Batches:
    """Sum a partition's sample weights by population, score bin, label and resample."""
    totals = {
        population: np.zeros((len(bin_edges), 2, resamples + 1))
        for population, bin_edges in edges.items()
    }
    for chunk in (
        batch[start : start + _BATCH_SIZE]
        for batch in batches
        for start in range(0, len(batch), _BATCH_SIZE)
    ):
        for population in pc.unique(chunk["population"]).to_pylist():
            rows = chunk.filter(pc.equal(chunk["population"], population))
            scores, labels, weights, seeds = (
                column.to_numpy() for column in rows.columns[1:]
            )
            counts = draw_poisson_counts(seeds, resamples + 1)
            counts[:, _ORIGINAL_SAMPLE_ID] = 1
            flat_indices = (
                2 * (edges[population].searchsorted(scores, "right") - 1) + labels
            )
            for index in np.unique(flat_indices):
                totals[population][divmod(index, 2)] += (
                    weights[flat_indices == index] @ counts[flat_indices == index]
                )
    for population, weights in totals.items():
        bins, labels, resample_ids = nonzero_indices = np.nonzero(weights)
        columns = [
            pa.repeat(population, len(bins)),
            edges[population][bins],
            labels,
            weights[nonzero_indices],
            resample_ids,
        ]
        yield pa.record_batch(
            columns,
            ["population", "win_probability", "label_won", "sample_weight", "resample"],
        )
