"""Mutual information between each feature and ``label_won``, in nats.

Categorical features use joint frequencies. Numeric features use the nearest-neighbour estimator of Ross (2014),
"Mutual Information between Discrete and Continuous Data Sets". For each row it needs m: the number of rows closer
than the row's third-nearest neighbour with the same label, with ties broken by a small random jitter.

Most features are small counts, so nearly all rows tie. Adding jitter would require sorting every row for
every feature. This module uses the estimator's expectation over the jitter instead, which is deterministic
and depends only on the row count of each (value, label) cell of the contingency table:

* In a cell with more than three rows, the neighbour has the same value. Jitter orders tied rows
  randomly, so E[digamma(m)] = digamma(3) - digamma(cell count) + digamma(value count).
* In a smaller cell, the neighbour lies at some radius. m is the number of rows strictly inside it plus a
  negative hypergeometric count of the rows on its boundary, and E[digamma(m)] is approximated to second order.
"""

from pyspark.sql import DataFrame

from funnelcast.columns import FeatureLists
from funnelcast.functions.numeric import digamma
from funnelcast.functions.sql import aliased_columns, sums
from funnelcast.operators.model_rows import unpivot_features, is_categorical_sql
from funnelcast.operators.ordering import with_neighbours, with_running_totals
from funnelcast.runtime import checkpoint, union_all

N_NEIGHBOURS = 3
MISSING_VALUE = -1

_FEATURE_KEYS = ["model_name", "feature"]


def compute_mutual_information(df: DataFrame, features: FeatureLists) -> DataFrame:
    """Compute ``mutual_info`` with ``label_won`` and its per-model ``rank`` for every non-constant feature."""
    is_discrete = is_categorical_sql(df, features)
    value_counts_df = checkpoint(
        unpivot_features(df, features, ["label_won"])
        .groupBy(
            *_FEATURE_KEYS,
            "category",
            *aliased_columns(position=f"coalesce(value, {MISSING_VALUE})"),
        )
        .agg(
            *aliased_columns(
                n="count(*)",
                won="sum(label_won)",
                forms="IF(count(value) IN (0, count(*)), 1, 2)",
            )
        )
    )
    cells_df = value_counts_df.selectExpr(
        "*", "stack(2, 1, won, 0, n - won) AS (label, own)"
    ).filter("own > 0")
    cell_terms_df = cells_df.selectExpr(
        *_FEATURE_KEYS,
        "label",
        "own AS label_rows",
        "forms * own / n AS distinct_values",
        f"""own * CASE WHEN {is_discrete} THEN ln(own / n)
                       WHEN own > {N_NEIGHBOURS} THEN {digamma("own")} - {digamma("n")}
                       ELSE 0 END AS evidence""",
    )
    is_numeric = f"NOT {is_discrete}"
    label_surprisal = f"""CASE WHEN {is_discrete} THEN ln(all_rows / label_rows)
                        WHEN label_rows > {N_NEIGHBOURS} THEN {digamma("all_rows")} - {digamma("label_rows")}
                        ELSE 0 END"""
    return (
        union_all(
            cell_terms_df,
            _sum_small_cell_digammas(
                cells_df.filter(is_numeric), value_counts_df.filter(is_numeric)
            ),
        )
        .groupBy(*_FEATURE_KEYS, "label")
        .agg(*sums("label_rows", "distinct_values", "evidence"))
        .selectExpr(
            "*", "sum(label_rows) OVER (PARTITION BY model_name, feature) AS all_rows"
        )
        .groupBy(*_FEATURE_KEYS)
        .agg(
            *aliased_columns(
                varies="sum(distinct_values) > 1.5",
                mutual_info=f"greatest(sum((evidence + label_rows * {label_surprisal}) / all_rows), 0D)",
            )
        )
        .filter("varies")
        .selectExpr(
            *_FEATURE_KEYS,
            f"{is_discrete} AS is_discrete",
            "mutual_info",
            "row_number() OVER (PARTITION BY model_name ORDER BY mutual_info DESC, feature) AS rank",
        )
    )


def _with_radius(cells_df: DataFrame) -> DataFrame:
    """Return the small cells with the ``low`` and ``high`` bounds of their k-th nearest neighbour radius.

    ``rim_own`` counts the same-label rows on the boundary, and ``needed`` is the k-th neighbour's rank among them.
    """

    def count_neighbours_sql(condition: str) -> str:
        return f"aggregate(near, 0L, (total, cell) -> total + IF({condition}, cell.own, 0))"

    def boundary_sql(comparison: str, fallback: str) -> str:
        boundary_cells = f"filter(near, cell -> cell.gap = radius AND cell.position {comparison} position)"
        return f"coalesce(get({boundary_cells}, 0).position, {fallback})"

    neighbours_needed = f"{N_NEIGHBOURS + 1} - own"
    return (
        with_neighbours(
            cells_df,
            [*_FEATURE_KEYS, "label"],
            ["position"],
            "struct(position, own)",
            N_NEIGHBOURS,
        )
        .filter(f"own <= {N_NEIGHBOURS}")
        .selectExpr(
            "*",
            "transform(neighbours, cell -> struct(cell.position AS position, cell.own AS own,"
            " abs(cell.position - position) AS gap)) AS near",
        )
        .selectExpr(
            "*",
            f"array_min(filter(near.gap, gap -> {count_neighbours_sql('cell.gap <= gap')} >= {neighbours_needed})) AS radius",
        )
        .selectExpr(
            *cells_df.columns,
            f"{neighbours_needed} - {count_neighbours_sql('cell.gap < radius')} AS needed",
            f"{count_neighbours_sql('cell.gap = radius')} AS rim_own",
            f"{boundary_sql('<', 'position - radius')} AS low",
            f"{boundary_sql('>', 'position + radius')} AS high",
        )
    )


def _sum_small_cell_digammas(
    cells_df: DataFrame, value_counts_df: DataFrame
) -> DataFrame:
    """Sum digamma(3) - E[digamma(m)] over the rows of each small cell.

    Probe rows sorted just before and after each radius bound look up the cumulative row count across both labels.
    """
    cell_cols = [*_FEATURE_KEYS, "label", "position", "own", "needed", "rim_own"]
    probes_df = _with_radius(
        cells_df.select(*_FEATURE_KEYS, "label", "position", "own")
    ).selectExpr(
        *cell_cols,
        """stack(4, low,  -1,  0, -1,
                    low,   1, -1,  1,
                    high, -1,  1, -1,
                    high,  1,  0,  1) AS (place, side, inside_sign, rim_sign)""",
    )
    data_points_df = value_counts_df.selectExpr(
        *_FEATURE_KEYS, "position AS place", "0 AS side", "n"
    )
    combined_df = union_all(probes_df.filter("place IS NOT NULL"), data_points_df)
    rank_fraction = "needed / (rim_own + 1)"
    return (
        with_running_totals(
            combined_df, _FEATURE_KEYS, ["place", "side"], {"passed": "coalesce(n, 0)"}
        )
        .groupBy(*cell_cols)
        .agg(
            *aliased_columns(
                inside="greatest(sum(inside_sign * passed), own)",
                rim="double(greatest(sum(rim_sign * passed), rim_own))",
            )
        )
        .selectExpr(
            "*",
            f"inside - 1 + {rank_fraction} * (rim + 1) AS mean",
            f"{rank_fraction} * (1 - {rank_fraction}) * (rim + 1) * (rim - rim_own) / (rim_own + 2) AS variance",
        )
        .selectExpr(
            *_FEATURE_KEYS,
            "label",
            f"own * ({digamma(str(N_NEIGHBOURS))} - {digamma('mean')} + log1p(variance / pow(mean - 0.5, 2)) / 2)"
            " AS evidence",
        )
    )
