"""Time from stage entry to win or loss, using the Aalen-Johansen estimator for competing risks.

Using only closed deals would underestimate time to close, because slow deals are the ones still open.
Open deals are right-censored: they count as at risk for as long as they have been observed.
"""

from datetime import date

from pyspark.sql import DataFrame

from funnelcast.functions.dates import midnight_literal
from funnelcast.functions.sql import aliased_columns
from funnelcast.functions.text import clean_category
from funnelcast.operators.history import get_funnel_slices


def compute_closing_curves(
    tracked: DataFrame, stage_history: DataFrame, today: date
) -> DataFrame:
    """Compute open, won and lost probabilities by vertical, stage and days since stage entry.

    Deals are aggregated by day first, so each curve has at most one row per day. Stages entered after
    the close date or after today are excluded.
    """
    is_settled = f"close_row_count = 1 AND true_close_date <= {midnight_literal(today)}"
    observed = tracked.filter(f"close_row_count = 0 OR {is_settled}").withColumn(
        "vertical", clean_category("vertical")
    )
    stage_entries = (
        get_funnel_slices(stage_history)
        .filter("stage_number >= 1")
        .groupBy("opportunity_id", "stage_number")
        .agg(*aliased_columns(entered="min(slice_start)"))
    )
    duration = aliased_columns(
        duration_days=f"datediff(coalesce(true_close_date, {midnight_literal(today)}), entered)"
    )
    outcome_counts = aliased_columns(
        won="count_if(label_won = 1)",
        lost="count_if(label_won = 0)",
        still_open="count_if(label_won IS NULL)",
    )
    window = "PARTITION BY vertical, stage_number ORDER BY duration_days"
    log_survival = f"sum(log1p(-(won + lost) / at_risk)) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        stage_entries.join(observed, "opportunity_id")
        .groupBy("vertical", "stage_number", *duration)
        .agg(*outcome_counts)
        .filter("duration_days >= 0")
        .selectExpr(
            "*", f"sum(won + lost + still_open) OVER ({window} DESC) AS at_risk"
        )
        .selectExpr("*", f"exp(coalesce({log_survival}, 0)) AS open_before")
        .selectExpr(
            "vertical",
            "stage_number",
            "duration_days",
            "at_risk",
            "won",
            "lost",
            "still_open",
            "open_before * (1 - (won + lost) / at_risk) AS open_probability",
            *(
                f"sum(open_before * {event} / at_risk) OVER ({window}) AS {event}_probability"
                for event in ("won", "lost")
            ),
        )
    )
