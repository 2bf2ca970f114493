"""Exact order statistics from value counts, without moving a whole group to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from funnelcast.operators.ordering import with_running_totals


def with_value_ranks(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rank each distinct ``value``, with frequency ``n``, among the non-null values of its group.

    Adds ``n_below`` (the count of smaller values), ``n_present`` (the count of non-null values) and any
    additional group ``totals``.
    """
    non_null_count = "IF(value IS NULL, 0, n)"
    order_by = [name for name in ("value", "category") if name in counts_df.columns]
    ranked_df = with_running_totals(
        counts_df,
        group_cols,
        order_by,
        {"_up_to": non_null_count},
        {"n_present": non_null_count, **(totals or {})},
    )
    return ranked_df.selectExpr(
        "* EXCEPT (_up_to)", f"_up_to - {non_null_count} AS n_below"
    )


def value_at_sql(position: str) -> str:
    """Return a SQL aggregate over ranked values that selects the value at a 0-based position in the sorted group."""
    return f"max(IF(n_below <= {position}, value, NULL))"


MEDIAN = f"(({value_at_sql('(n_present - 1) DIV 2')} + {value_at_sql('n_present DIV 2')}) / 2)"
