"""Time-based splitting of closed deals, and stratified train/test splitting of the training pool."""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from funnelcast.functions.dates import midnight_literal
from funnelcast.functions.sql import aliased_columns, quote
from funnelcast.operators.ordering import with_rank, with_running_totals
from funnelcast.runtime import checkpoint, collect_bounded
from funnelcast.settings import Split, Windows

# Covers a century of fiscal quarters for every outcome, with headroom for mistyped quarters.
_MAX_STRATA = 10_000

_STRATUM_EXPR = "concat(coalesce(fy_quarter, 'ANY'), '_', outcome_type)"


def with_period(
    closed_deals: DataFrame, windows: Windows, periods: Sequence[str] = ()
) -> DataFrame:
    """Add ``period`` based on the close date: 'pool', 'eval' or 'outside'.

    ``periods`` filters to 'pool', 'eval' or both, using a predicate that is pushed down to the scan.
    """
    after_pool, after_eval = (
        midnight_literal(day + timedelta(days=1))
        for day in (windows.train_cutoff, windows.eval_end)
    )
    conditions = {
        "pool": f"true_close_date < {after_pool}",
        "eval": f"true_close_date >= {midnight_literal(windows.eval_start)} AND true_close_date < {after_eval}",
    }
    if periods:
        closed_deals = closed_deals.filter(
            " OR ".join(conditions[period] for period in periods)
        )
    cases = " ".join(
        f"WHEN {condition} THEN {quote(period)}"
        for period, condition in conditions.items()
    )
    return closed_deals.selectExpr("*", f"CASE {cases} ELSE 'outside' END AS period")


def with_split(deals: DataFrame, split: Split) -> DataFrame:
    """Add ``stratum`` and ``split``. The split is 'train' or 'test' for pool deals, and the period otherwise."""
    return fit_split(deals, split)(deals)


def fit_split(deals: DataFrame, split: Split) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``stratum`` and ``split`` to narrow or wide projections of these deals.

    Each stratum (quarter and outcome) gets its exact share of test deals: those with the lowest seeded
    ID hashes. Only the hashes are sorted, to find each stratum's cutoff. Applying the split is then a
    per-row comparison that is independent of row order and does not shuffle the deals.
    """
    hash_sql = f"xxhash64({split.seed}L, opportunity_id)"
    hashes = checkpoint(
        deals.filter("period = 'pool'").selectExpr(
            f"{_STRATUM_EXPR} AS cell", f"{hash_sql} AS draw"
        )
    )
    cell_sizes = dict(
        collect_bounded(
            hashes.groupBy("cell").count(), _MAX_STRATA, "quarters and outcomes"
        )
    )
    strata = merge_small_strata(cell_sizes, split.min_stratum)
    sizes = dict(sorted(_sum_stratum_sizes(strata, cell_sizes).items()))
    quotas = apportion(
        sizes, math.ceil(sum(sizes.values()) * Fraction(str(split.test_fraction)))
    )

    stratum_map = _map_literal_sql(
        {cell: quote(stratum) for cell, stratum in strata.items()}, "STRING"
    )
    offsets = accumulate(sizes.values(), initial=0)
    cutoff_ranks = [
        offset + quotas[stratum]
        for stratum, offset in zip(sizes, offsets)
        if quotas[stratum]
    ]
    ranked = with_rank(
        hashes.selectExpr(f"{stratum_map}[cell] AS stratum", "draw"),
        ["stratum", "draw"],
    )
    cutoff_rows = ranked.filter(ranked["rank"].isin(cutoff_ranks)).collect()
    cutoff_map = _map_literal_sql(
        {row.stratum: f"{row.draw}L" for row in cutoff_rows}, "BIGINT"
    )

    stratum_sql = (
        f"IF(period = 'pool', {stratum_map}[{_STRATUM_EXPR}], NULL) AS stratum"
    )
    split_sql = f"IF(period = 'pool', IF({hash_sql} <= {cutoff_map}[stratum], 'test', 'train'), period) AS split"
    return lambda df: df.selectExpr("*", stratum_sql).selectExpr("*", split_sql)


def assign_folds(deals: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Assign a 1-based ``fold`` round-robin in seeded hash order, so fold sizes per label differ by at most one."""
    order_by = [f"xxhash64({seed}L, 'fold', opportunity_id)", "opportunity_id"]
    ranked = with_running_totals(
        deals.select("opportunity_id", "label_won"),
        ["label_won"],
        order_by,
        {"place": "1"},
    )
    return ranked.selectExpr(
        "opportunity_id", f"int((place - 1) % {num_folds}) + 1 AS fold"
    )


def merge_small_strata(cell_sizes: dict[str, int], min_size: int) -> dict[str, str]:
    """Map quarter/outcome cells to strata, merging small cells by outcome and single-deal strata into 'ANY'."""
    strata = {
        cell: cell if size >= min_size else f"ANY_{cell.rpartition('_')[2]}"
        for cell, size in cell_sizes.items()
    }
    sizes = _sum_stratum_sizes(strata, cell_sizes)
    return {
        cell: stratum if sizes[stratum] >= 2 else "ANY"
        for cell, stratum in strata.items()
    }


def apportion(sizes: dict[str, int], sample_size: int) -> dict[str, int]:
    """Allocate ``sample_size`` in proportion to ``sizes`` using the largest remainder method."""
    total = sum(sizes.values())
    quotas = {name: size * sample_size // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(sizes[name] * sample_size % total), name)
    )
    for name in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def compute_outcome_distribution(deals: DataFrame) -> DataFrame:
    """Compute the count and percentage of each outcome within each split."""
    return (
        deals.groupBy("split", "outcome_type")
        .agg(*aliased_columns(n="count(*)"))
        .selectExpr("*", "100 * n / sum(n) OVER (PARTITION BY split) AS pct_of_split")
    )


def _sum_stratum_sizes(
    strata: dict[str, str], cell_sizes: dict[str, int]
) -> Counter[str]:
    sizes = Counter()
    for cell, size in cell_sizes.items():
        sizes[strata[cell]] += size
    return sizes


def _map_literal_sql(literals: dict[str, str], value_type: str) -> str:
    entries = ", ".join(f"{quote(key)}, {value}" for key, value in literals.items())
    return f"CAST(map({entries}) AS MAP<STRING, {value_type}>)"
