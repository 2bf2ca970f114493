"""As-of and interval aggregations over events, without a range join.

Joining an account's activities to its deals' stage visits compares every pair, which is quadratic for a hot
key such as a house account. Instead, each lookup is a probe row that is unioned with the events and reads a
running total, so the work is linear. To spread a hot key across tasks, aggregation runs in two phases:
first over daily totals, whose count is bounded by the date range, and then within each day.
If the caller identifies the hot keys, all other keys skip the first phase and need only one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.sql import aliased_columns
from funnelcast.runtime import stored_together, union_all

ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"

# A key is hot if it would fill more than this fraction of an average shuffle partition.
_HOT_KEY_SHARE = 0.1
# Minimum support accepted by Spark's ``freqItems``, at which it returns at most 10,000 keys.
_MIN_SUPPORT = 1e-4


def has_busy_key(df: DataFrame, key: str) -> Column:
    """Return a predicate matching every hot value of ``key`` in ``df``. May include false positives."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (hot_keys,) = (
        df.filter(f"{key} IS NOT NULL")
        .freqItems([key], max(_HOT_KEY_SHARE / num_partitions, _MIN_SUPPORT))
        .first()
    )
    return F.col(key).isin(hot_keys)


def aggregate_as_of(
    events: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str],
    max_columns: Sequence[str] = (),
    is_busy: Column | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add to each probe the running sums and maxima of its key's events, up to and including its ``moment``.

    Both inputs need ``keys`` and ``moment`` columns; rows with a null in any of them never match. Empty sums are 0.
    Both inputs are read more than once, so pass table scans or materialized DataFrames.

    ``is_busy`` is an optional hot-key predicate: only matching keys are partitioned by day. Results are unaffected.
    If ``distinct`` is set, probes are deduplicated on all columns.
    """
    agg_exprs = _folds(sum_columns, max_columns)
    keys_sql = ", ".join(keys)
    has_keys_and_time = _has_keys_and_time_sql(keys)
    is_busy = F.lit(True) if is_busy is None else is_busy
    events = events.filter(has_keys_and_time).select(*keys, "moment", *agg_exprs)
    hot_key_events = events.filter(is_busy)
    other_events = events.filter(~is_busy)
    partition_day = F.when(is_busy, F.expr("date(moment)"))
    valid_probes = probes.filter(has_keys_and_time).withColumns(
        {"_day": partition_day, "_is_probe": F.lit(True)}
    )

    bucketed_events = hot_key_events.selectExpr(
        *keys, f"date_add(date(moment - {ONE_MICROSECOND}), 1) AS _day", *agg_exprs
    )
    daily_window = f"PARTITION BY {keys_sql} ORDER BY _day ROWS UNBOUNDED PRECEDING"
    start_of_day_totals = (
        union_all(
            bucketed_events,
            valid_probes.filter(is_busy).selectExpr(*keys, "_day", "_is_probe"),
        )
        .groupBy(*keys, "_day")
        .agg(*aliased_columns(**agg_exprs, _is_asked="max(_is_probe)"))
        .selectExpr(
            *keys, "_day", "_is_asked", *_build_window_exprs(agg_exprs, daily_window)
        )
        .filter("_is_asked")
        .selectExpr(*keys, "_day", "CAST(_day AS TIMESTAMP_NTZ) AS moment", *agg_exprs)
    )
    intraday_events = (
        hot_key_events.filter("moment > CAST(date(moment) AS TIMESTAMP_NTZ)")
        .groupBy(*keys, "moment")
        .agg(*aliased_columns(**agg_exprs, _day="date(moment)"))
    )
    tiebreakers = (
        [name for name in probes.columns if name not in (*keys, "moment")]
        if distinct
        else []
    )
    order_by = ", ".join(["moment", "_is_probe NULLS FIRST", *tiebreakers])
    intraday_window = (
        f"PARTITION BY {keys_sql}, _day ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    is_duplicate = (
        f"row_number() OVER ({intraday_window}) > rank() OVER ({intraday_window})"
        if distinct
        else "false"
    )
    probe_totals = (
        union_all(valid_probes, start_of_day_totals, intraday_events, other_events)
        .selectExpr(
            *probes.columns,
            "_is_probe",
            f"{is_duplicate} AS _is_copy",
            *_build_window_exprs(agg_exprs, intraday_window),
        )
        .filter("_is_probe AND NOT _is_copy")
    )
    null_probes = probes.filter(f"NOT ({has_keys_and_time})")
    return union_all(
        probe_totals, null_probes.distinct() if distinct else null_probes
    ).selectExpr(
        *probes.columns,
        *(f"coalesce({name}, 0) AS {name}" for name in sum_columns),
        *max_columns,
    )


def aggregate_over_intervals(
    events: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    sum_columns: Sequence[str],
    timestamp_columns: Sequence[str] = (),
) -> DataFrame:
    """Sum the events within each span (bounds inclusive), then aggregate the spans by ``group_keys``.

    Each span has ``keys``, ``span_start``, ``span_end`` and ``visits``, the number of times it is counted.
    A span is empty if its end is null or before its start. The result has ``group_keys``, ``visits`` and
    ``sum_columns``, plus the latest in-span value of each of ``timestamp_columns``, which must hold the
    event's ``moment`` or null. Each input is read once.
    """
    before_start = f"span_start - {ONE_MICROSECOND}"
    passthrough_columns = [*dict.fromkeys([*group_keys, *keys]), "span_start"]
    event_totals, projected_spans = stored_together(
        events.filter(_has_keys_and_time_sql(keys))
        .groupBy(*keys, "moment")
        .agg(*aliased_columns(**_folds(sum_columns, timestamp_columns))),
        spans.select(*passthrough_columns, "span_end", "visits"),
    )
    boundary_probes = projected_spans.selectExpr(
        *passthrough_columns,
        f"inline(array(struct({before_start} AS moment, -visits AS times),"
        f" struct(greatest(span_end, {before_start}) AS moment, visits AS times)))",
    )
    return (
        aggregate_as_of(
            event_totals, boundary_probes, keys, sum_columns, timestamp_columns
        )
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                visits="sum(greatest(times, 0))",
                **{name: f"sum(times * {name})" for name in sum_columns},
                **{
                    name: f"max(IF({name} >= span_start, {name}, NULL))"
                    for name in timestamp_columns
                },
            )
        )
    )


def _folds(sum_columns: Sequence[str], max_columns: Sequence[str]) -> dict[str, str]:
    return {name: f"sum({name})" for name in sum_columns} | {
        name: f"max({name})" for name in max_columns
    }


def _has_keys_and_time_sql(keys: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "moment"))


def _build_window_exprs(agg_exprs: dict[str, str], window: str) -> list[str]:
    return [f"{expr} OVER ({window}) AS {name}" for name, expr in agg_exprs.items()]
