"""Distributed isotonic calibration that collects neither the scores nor the fitted curve to the driver.

Tasks pool adjacent violators within range partitions of the scores. A range's pools are the edges of the lower convex
hull of its cumulative wins. The hull of adjacent ranges is the hull of their hulls, so they merge by tree reduction.
A hull over n rows has about n^(1/3) edges.

The curve is stored as a paged table of knots. Each score looks up its page in a small index and is joined to that page.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelcast.functions.numeric import count_below, double
from funnelcast.functions.sql import array_of, case_by_model, aliased_columns, quote
from funnelcast.models.bundle import Isotonic
from funnelcast.operators.joins import join_lookup
from funnelcast.operators.ordering import with_rank
from funnelcast.runtime import Batches, map_batches, scratch_path, stored, union_all

_POOL_SCHEMA = (
    "model_name string, block int, low double, high double, won double, weight double"
)
_PAGE_SCHEMA = "page int, scores array<double>, rates array<double>"
_FAN_IN = 16
# Page size is the larger of this and the square root of the knot count, keeping both the pages and the index small.
_MIN_PAGE_SIZE = 64


def pool_adjacent_violators(points_df: DataFrame) -> DataFrame:
    """Run PAVA per model on materialized points, one per ``raw_score`` with its ``won`` and ``lost`` weights.

    Returns the materialized pools, each with a score range (``low`` to ``high``), ``won`` and total ``weight``.
    """
    sorted_df = points_df.repartitionByRange(
        "model_name", "raw_score"
    ).sortWithinPartitions("model_name", "raw_score")
    pool_exprs = [
        "spark_partition_id() AS block",
        "raw_score AS low",
        "raw_score AS high",
        "won",
        "won + lost AS weight",
    ]
    pools_df = stored(
        map_batches(
            sorted_df.selectExpr("model_name", *pool_exprs), _pool_batches, _POOL_SCHEMA
        )
    )
    n_blocks = pools_df.selectExpr("coalesce(max(block), 0) + 1").first()[0]
    while True:
        grouped = pools_df.withColumn(
            "block", (pools_df["block"] / _FAN_IN).cast("int")
        ).groupBy("model_name", "block")
        pools_df = grouped.applyInArrow(
            lambda hulls: _merge_pools(hulls.sort_by("low")), _POOL_SCHEMA
        )
        if (n_blocks := math.ceil(n_blocks / _FAN_IN)) == 1:
            return stored(pools_df)


def store_curve(knots_df: DataFrame) -> Isotonic:
    """Write a curve to shared storage. Requires at least one knot, each with a distinct ``score`` and a ``rate``."""
    ranked_df = with_rank(knots_df, ["score"])
    path = scratch_path(knots_df.sparkSession, "curve")
    page_size = max(_MIN_PAGE_SIZE, math.isqrt(ranked_df.count()))
    # Boundary knots are written to both adjacent pages, so a score never needs more than one page.
    page_expr = f"explode(array_distinct(array(int((rank - 1) DIV {page_size}), int((rank - 2) DIV {page_size})))) AS page"
    (
        ranked_df.selectExpr(page_expr, "struct(score, rate) AS corner")
        .groupBy("page")
        .agg(*aliased_columns(corners="sort_array(collect_list(corner))"))
        .selectExpr("page", "corners.score AS scores", "corners.rate AS rates")
        .write.parquet(path)
    )
    starts_df = (
        knots_df.sparkSession.read.schema(_PAGE_SCHEMA)
        .parquet(path)
        .filter("page > 0")
        .selectExpr("scores[0]")
    )
    return Isotonic(tuple(sorted(start for (start,) in starts_df.collect())), path)


def with_curve_value(
    scored_df: DataFrame, curves: Mapping[str, Isotonic], output_column: str
) -> DataFrame:
    """Add the model's curve value at ``raw_score``, linearly interpolated between knots and clamped outside them."""
    page_dfs = (
        scored_df.sparkSession.read.schema(_PAGE_SCHEMA)
        .parquet(curve.path)
        .selectExpr(
            f"{quote(model)} AS model_name",
            "page AS _page",
            "scores AS _xs",
            "rates AS _ys",
        )
        for model, curve in curves.items()
    )
    max_length = (
        _MIN_PAGE_SIZE + max(len(curve.page_starts) for curve in curves.values()) + 1
    )
    page_starts = case_by_model(
        {
            model: array_of(map(double, curve.page_starts), "DOUBLE")
            for model, curve in curves.items()
        }
    )
    page_expr = count_below(page_starts, "raw_score", max_length)
    interpolated = "_ys[_at - 1] + (_ys[_at] - _ys[_at - 1]) * ((raw_score - _xs[_at - 1]) / (_xs[_at] - _xs[_at - 1]))"
    value_expr = f"CASE _at WHEN 0 THEN _ys[0] WHEN size(_xs) THEN _ys[_at - 1] ELSE least({interpolated}, _ys[_at]) END"
    return (
        join_lookup(
            scored_df.selectExpr("*", f"{page_expr} AS _page"),
            union_all(*page_dfs),
            ["model_name", "_page"],
        )
        .selectExpr("*", f"{count_below('_xs', 'raw_score', max_length)} AS _at")
        .selectExpr(
            "* EXCEPT (_page, _xs, _ys, _at)", f"{value_expr} AS {output_column}"
        )
    )


def find_pool_starts(won: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Pool adjacent violators among sorted points and return the start index of each pool."""
    starts = np.arange(len(won))
    # Merge order does not matter, so pool all non-increasing runs at once. Each pass typically halves the points.
    while len(
        run_starts := np.flatnonzero(np.r_[True, np.diff(won / weight) > 0])
    ) < 0.9 * len(starts):
        starts = starts[run_starts]
        won = np.add.reduceat(won, run_starts)
        weight = np.add.reduceat(weight, run_starts)
    pools = []
    for start, pool_won, pool_weight in zip(
        starts.tolist(), won.tolist(), weight.tolist()
    ):
        while pools and pools[-1][1] / pools[-1][2] >= pool_won / pool_weight:
            start, prev_won, prev_weight = pools.pop()
            pool_won = pool_won + prev_won
            pool_weight = pool_weight + prev_weight
        pools.append((start, pool_won, pool_weight))
    return np.array([start for start, *_ in pools])


def _pool_batches(batches: Batches) -> Batches:
    for batch in batches:
        for model in pc.unique(batch["model_name"]):
            yield from _merge_pools(
                pa.table(batch.filter(pc.equal(batch["model_name"], model)))
            ).to_batches()


def _merge_pools(pools: pa.Table) -> pa.Table:
    won = pools["won"].to_numpy()
    weight = pools["weight"].to_numpy()
    starts = find_pool_starts(won, weight)
    return pa.table(
        {
            **{
                name: pools[name].take(starts)
                for name in ("model_name", "block", "low")
            },
            "high": pools["high"].take(np.r_[starts[1:], len(pools)] - 1),
            "won": np.add.reduceat(won, starts),
            "weight": np.add.reduceat(weight, starts),
        }
    )
