"""Distributed ranks, running totals and neighbour lookups for groups too large for one task.

A window over a whole model or scoring day would sort that group on one executor. These operators range-partition
the rows evenly, compute within each partition, and exchange only the partition totals.
The partitions are checkpointed because range boundaries come from a sample, so recomputation could assign
rows to different partitions. Sampling evaluates the last stage of the input twice, so pass aggregated or
materialised data rather than, for example, a DataFrame with a pending scoring step.

``order_by`` is a list of SQL expressions, each optionally followed by `` DESC``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.sql import sums
from funnelcast.runtime import checkpoint, create_local_df, union_all


def to_sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert SQL sort expressions to Columns."""
    return [
        (
            F.expr(key.removesuffix(" DESC")).desc()
            if key.endswith(" DESC")
            else F.expr(key)
        )
        for key in order_by
    ]


def sort_checkpointed(checkpointed_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort a checkpointed DataFrame. A single partition, typical for reports, needs no sampling or shuffle."""
    sort = (
        checkpointed_df.sortWithinPartitions
        if _get_partition_count(checkpointed_df) <= 1
        else checkpointed_df.orderBy
    )
    return sort(*to_sort_columns(order_by))


def with_rank(
    df: DataFrame, order_by: Sequence[str], rank_col: str = "rank"
) -> DataFrame:
    """Add a global 1-based row number. The result is checkpointed in order, so it can be written without a sort."""
    sort_cols = to_sort_columns(order_by)
    sorted_df = checkpoint(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _slot",
        )
    )
    if _get_partition_count(sorted_df) <= 1:
        return sorted_df.selectExpr(*df.columns, f"_slot + 1 AS {rank_col}")
    offsets, preceding_rows = [], 0
    for partition_id, first_row_id, row_count in sorted(
        sorted_df.groupBy("_block").agg(F.min("_slot"), F.count("*")).collect()
    ):
        offsets.append(
            {"_block": partition_id, "_shift": preceding_rows + 1 - first_row_id}
        )
        preceding_rows += row_count
    offsets_df = F.broadcast(
        create_local_df(df.sparkSession, offsets, "_block int, _shift bigint")
    )
    return sorted_df.join(offsets_df, "_block").selectExpr(
        *df.columns, f"_slot + _shift AS {rank_col}"
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add per-group sums, specified as ``{new column: SQL expression to sum}``.

    ``running`` sums up to and including the current row; ``totals`` sums the whole group. Rows that tie on
    ``order_by`` are summed in arbitrary order and cannot be split across partitions.
    """
    totals = totals or {}
    sum_exprs = {**running, **totals}
    partitioned_df = checkpoint(
        df.repartitionByRange(*to_sort_columns([*group_cols, *order_by])).selectExpr(
            "*",
            "spark_partition_id() AS _block",
            *(f"{expr} AS {name}" for name, expr in sum_exprs.items()),
        )
    )
    window_input_df = partitioned_df.selectExpr("*", "true AS _is_row")
    if (n_partitions := _get_partition_count(partitioned_df)) > 1:
        offsets_df = _compute_partition_offsets(
            partitioned_df, group_cols, list(running), list(totals)
        )
        # Hash partitioning would cause skew, sending several ranges to some tasks and none to others.
        window_input_df = union_all(window_input_df, offsets_df).repartitionById(
            n_partitions, "_block"
        )
    partition_window = f"PARTITION BY {', '.join([*group_cols, '_block'])} ORDER BY {', '.join(['_is_row', *order_by])}"
    window_prefix = f"{partition_window} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    summed_df = window_input_df.selectExpr(
        "_is_row",
        *df.columns,
        *(
            f"sum({name}) OVER ({window_prefix} CURRENT ROW) AS {name}"
            for name in running
        ),
        *(
            f"sum({name}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {name}"
            for name in totals
        ),
    )
    return summed_df.filter("_is_row").drop("_is_row")


def with_neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_expr: str,
    reach: int,
    tile_rows: int = 50_000,
) -> DataFrame:
    """Add a ``neighbours`` array of ``value_expr`` for up to ``reach`` preceding and following rows in the group.

    Groups are split into tiles of ``tile_rows`` rows. Rows near a tile boundary are replicated to the adjacent
    tile, so that no neighbours are missed.
    """
    numbered_df = with_running_totals(df, group_cols, order_by, {"_position": "1"})
    tile_ids = f"sequence((_position - {reach}) DIV {tile_rows}, (_position + {reach}) DIV {tile_rows})"
    tile_window = f"PARTITION BY {', '.join([*group_cols, '_tile'])} ORDER BY _position"
    neighbour_exprs = [
        f"{func}({value_expr}, {i + 1}) OVER ({tile_window})"
        for func in ("lag", "lead")
        for i in range(reach)
    ]
    return (
        numbered_df.selectExpr("*", f"explode({tile_ids}) AS _tile")
        .selectExpr("*", f"array({', '.join(neighbour_exprs)}) AS _around")
        .filter(f"_tile = _position DIV {tile_rows}")
        .selectExpr(*df.columns, "array_compact(_around) AS neighbours")
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    running: list[str],
    totals: list[str],
) -> DataFrame:
    """Return one offset row per group and partition, with the sums contributed by the group's other partitions."""
    group_window = (
        f"PARTITION BY {', '.join(group_cols)} ORDER BY _block"
        if group_cols
        else "ORDER BY _block"
    )
    window_prefix = f"{group_window} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        partitioned_df.groupBy(*group_cols, "_block")
        .agg(*sums(*running, *totals))
        .selectExpr(
            *group_cols,
            "_block",
            "false AS _is_row",
            *(
                f"sum({name}) OVER ({window_prefix} 1 PRECEDING) AS {name}"
                for name in running
            ),
            *(
                f"sum({name}) OVER ({window_prefix} UNBOUNDED FOLLOWING) - coalesce({name}, 0) AS {name}"
                for name in totals
            ),
        )
    )


def _get_partition_count(checkpointed_df: DataFrame) -> int:
    return checkpointed_df.rdd.getNumPartitions()
