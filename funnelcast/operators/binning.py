"""Bin features into readable ranges: business-defined where available, otherwise derived from the data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from funnelcast.functions.numeric import double
from funnelcast.functions.sql import aliased_columns, quote, quote_all, sums
from funnelcast.operators.quantiles import with_value_ranks

MISSING_BIN = "Missing / no data"


class BinRanges(NamedTuple):
    """Bin edges and labels. Each bin includes its lower edge and excludes its upper edge."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]


_DAY_RANGES = BinRanges(
    (0, 30, 60, 90, 180, 1e9),
    (
        "under 30 days",
        "30 to 59 days",
        "60 to 89 days",
        "90 to 179 days",
        "180 days or more",
    ),
)
_SHARE_RANGES = BinRanges(
    (0, 0.01, 0.3, 0.6, 1.01), ("under 1%", "1% to 30%", "30% to 60%", "60% or more")
)

# Business-defined bin ranges.
CURATED_RANGES = {
    "active_contact_count": BinRanges(
        (0, 1, 3, 6, 1e9), ("no contact", "1 or 2", "3 to 5", "6 or more")
    ),
    "pct_contacts_can_contact": BinRanges(
        (0, 0.5, 0.99, 1.01), ("under half", "half or more", "all")
    ),
    "prior_account_win_count": BinRanges(
        (0, 1, 2, 5, 1e9), ("no earlier win", "1 win", "2 to 4 wins", "5 wins or more")
    ),
    "days_in_suspect": _DAY_RANGES,
    "cycle_length_days": _DAY_RANGES,
    "amount": BinRanges(
        (0, 1, 5_000, 100_000, 750_000, 1e12),
        ("no amount", "under $5K", "$5K to $100K", "$100K to $750K", "$750K or more"),
    ),
    "max_stage_reached": BinRanges(
        (1, 2, 3, 4, 5, 6),
        ("Suspect", "Prospect", "Engaged", "Negotiating", "Contracting"),
    ),
    "is_remote_geo": BinRanges((-0.5, 0.5, 1.5), ("other owner", "remote queue")),
    "acct_meet_share": _SHARE_RANGES,
    "acct_call_share": _SHARE_RANGES,
}

_IS_CURATED = f"feature IN ({quote_all(CURATED_RANGES)})"


def aggregate_curated_bins(
    feature_values: DataFrame, group_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per group and curated bin of ``feature``. Out-of-range values are treated as missing."""
    return (
        feature_values.groupBy(
            *group_keys, *aliased_columns(slot=_curated_bin_index_sql())
        )
        .agg(*sums(*measures))
        .selectExpr(
            *group_keys,
            f"coalesce(string(slot), {quote(MISSING_BIN)}) AS bin",
            f"coalesce({_curated_bin_label_sql()}, {quote(MISSING_BIN)}) AS bin_label",
            *measures,
        )
    )


def aggregate_feature_bins(
    value_counts: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str] = (),
    n_bins: int = 4,
) -> DataFrame:
    """Bin each group independently and sum ``n`` and ``measures`` per non-empty bin.

    ``value_counts`` has one row per group and distinct ``value``, with its count ``n`` and, if categorical, its
    ``category``. ``group_keys`` must include ``feature``. Each category gets its own bin, and curated features use
    their predefined ranges. Other features get one bin per value if they have low cardinality, a zero bin plus
    quantile bins of the positive values if they are mostly zero, and ``n_bins`` quantile bins otherwise.

    Adds ``bin``, a readable ``bin_label``, ``bin_order`` (missing last), ``min_value`` and ``max_value``.
    """
    distribution_stats = {
        "distinct_values": "int(value IS NOT NULL)",
        "distinct_positives": "IF(value > 0, 1, 0)",
        "zeros": "IF(value = 0, n, 0)",
        "not_positive": "IF(value <= 0, n, 0)",
    }
    bin_index_sql = f"""CASE
        WHEN value IS NULL THEN NULL
        WHEN {_IS_CURATED} THEN {_curated_bin_index_sql()}
        WHEN category IS NOT NULL OR distinct_values <= {n_bins} THEN n_below
        WHEN 2 * zeros < n_present THEN {_quantile_bin_index_sql(n_bins, "n_present", "n_below")}
        WHEN value <= 0 THEN -1
        WHEN distinct_positives < {n_bins - 1} THEN 0
        ELSE {_quantile_bin_index_sql(n_bins - 1, "n_present - not_positive", "n_below - not_positive")} END"""
    min_sql, max_sql = (
        f"format_number({edge}, '0.####')" for edge in ("min_value", "max_value")
    )
    range_label_sql = (
        f"IF(min_value = max_value, {min_sql}, concat({min_sql}, ' to ', {max_sql}))"
    )
    return (
        with_value_ranks(value_counts, group_keys, distribution_stats)
        .groupBy(*group_keys, "category", *aliased_columns(slot=bin_index_sql))
        .agg(
            *sums("n", *measures),
            *aliased_columns(min_value="min(value)", max_value="max(value)"),
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY slot NULLS LAST) AS bin_order",
        )
        .selectExpr(
            "* EXCEPT (category, slot)",
            f"IF(slot IS NULL, {quote(MISSING_BIN)}, coalesce(category, string(IF({_IS_CURATED}, slot, bin_order))))"
            " AS bin",
            f"IF(slot IS NULL, {quote(MISSING_BIN)}, coalesce(category, {_curated_bin_label_sql()}, {range_label_sql})) AS bin_label",
        )
    )


def _quantile_bin_index_sql(n_bins: int, count_sql: str, rank_sql: str) -> str:
    """Build SQL that counts the quantile cut points below a value, using integer arithmetic.

    Cut point k is interpolated at position k * (count - 1) / n_bins of the sorted values, so it lies below exactly
    the values that first occur after that position. Cut points equal to the minimum must not split a bin, so
    they are counted for the minimum too, which keeps it in the same bin as the next values.
    """
    scaled_rank_sql = (
        f"IF({rank_sql} = 0, {n_bins} * (n - 1) + 1, {n_bins} * ({rank_sql}))"
    )
    return (
        " + ".join(
            f"int({cut_index} * ({count_sql} - 1) < {scaled_rank_sql})"
            for cut_index in range(1, n_bins)
        )
        or "0"
    )


def _curated_bin_index_sql() -> str:
    cases = []
    for feature, (edges, _) in CURATED_RANGES.items():
        when_clauses = " ".join(
            f"WHEN value < {double(edge)} THEN {bin_index or 'NULL'}"
            for bin_index, edge in enumerate(edges)
        )
        cases.append(f"WHEN {quote(feature)} THEN CASE {when_clauses} END")
    return f"CASE feature {' '.join(cases)} END"


def _curated_bin_label_sql() -> str:
    cases = (
        f"WHEN {quote(name)} THEN array({quote_all(ranges.labels)})"
        for name, ranges in CURATED_RANGES.items()
    )
    return f"get(CASE feature {' '.join(cases)} END, try_cast(slot - 1 AS INT))"
