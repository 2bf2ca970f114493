"""Measure periods of account inactivity for each deal.

Each account's activity is first aggregated into a sorted array of distinct dates, whose size is bounded by the date
range regardless of row count. Each deal's span is then located in that array by binary search, which avoids joining
deals to individual activities.
"""

from datetime import date

from pyspark.sql import DataFrame

from funnelcast.functions.dates import midnight_literal
from funnelcast.functions.numeric import count_below
from funnelcast.functions.sql import aliased_columns
from funnelcast.operators.joins import join_lookup

_MAX_DATE_ORDINAL = date.max.toordinal()


def get_deal_spans(tracked_deals: DataFrame, today: date) -> DataFrame:
    """Return the ``status`` and date range (``first_day`` to ``last_day``) of each open or settled tracked deal."""
    return (
        tracked_deals.filter(
            f"close_row_count = 0 OR close_row_count = 1 AND true_close_date <= {midnight_literal(today)}"
        )
        .selectExpr(
            "opportunity_id",
            "account_id",
            "CASE WHEN close_row_count = 0 THEN 'open' WHEN label_won = 1 THEN 'won' ELSE 'lost' END AS status",
            "max_stage_reached",
            "date(true_cycle_start) AS first_day",
            f"IF(close_row_count = 0, DATE '{today}', date(true_close_date)) AS last_day",
        )
        .filter("first_day <= last_day")
    )


def compute_idle_times(spans: DataFrame, activity: DataFrame) -> DataFrame:
    """Replace each span's date range with its active day count and its longest and final inactivity gaps."""
    active_days = (
        activity.filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(*aliased_columns(_busy="sort_array(collect_set(date(moment)))"))
    )
    start_index, end_index = (
        count_below("_busy", day, _MAX_DATE_ORDINAL)
        for day in ("first_day", "date_add(last_day, 1)")
    )
    gaps_expr = "zip_with(array_append(_touched, last_day), array_prepend(_touched, first_day), (b, a) -> datediff(b, a))"
    return (
        join_lookup(spans, active_days, ["account_id"])
        .selectExpr("*", f"{start_index} AS _before")
        .selectExpr(
            "*",
            f"coalesce(slice(_busy, _before + 1, {end_index} - _before), array()) AS _touched",
        )
        .selectExpr("*", f"{gaps_expr} AS _gaps")
        .selectExpr(
            *spans.drop("first_day", "last_day").columns,
            "size(_touched) AS touch_days",
            "array_max(_gaps) AS longest_idle_days",
            "element_at(_gaps, -1) AS final_idle_days",
        )
    )
