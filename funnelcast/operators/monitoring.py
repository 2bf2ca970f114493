"""Prediction log monitoring: score drift between runs and performance against actual outcomes."""

from pyspark.sql import DataFrame

from funnelcast.functions.numeric import (
    SCORE_BUCKETS,
    double,
    probability_bin,
    score_bucket,
    psi_term,
)
from funnelcast.functions.sql import aliased_columns, sums
from funnelcast.operators.ordering import with_running_totals

# Deduplication keeps the row that sorts highest by these columns for each deal and day.
ENTRY_ORDER = ("model_trained_at", "win_probability", "raw_score", "model_used")

LEAD_TIME_EDGES = (0, 30, 60, 90, 180)


def deduplicate_daily_entries(log_df: DataFrame) -> DataFrame:
    """Keep one row per deal and scoring day, which bounds a deal's row count by the number of scoring days."""
    latest_df = log_df.groupBy("opportunity_id", "scored_at").agg(
        *aliased_columns(entry=f"max(struct({', '.join(ENTRY_ORDER)}))")
    )
    return latest_df.select("opportunity_id", "scored_at", "entry.*")


def with_outcomes(entries_df: DataFrame, closed_df: DataFrame) -> DataFrame:
    """Add ``label_won`` and ``lead_days``, which are null unless the entry predates its deal's close date."""
    outcomes_df = closed_df.selectExpr(
        "opportunity_id", "label_won AS _label", "date(true_close_date) AS _close_day"
    )
    return entries_df.join(outcomes_df, "opportunity_id", "left").selectExpr(
        *entries_df.columns,
        "IF(scored_at < _close_day, _label, NULL) AS label_won",
        "IF(scored_at < _close_day, datediff(_close_day, scored_at), NULL) AS lead_days",
    )


def get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return the latest entry for each deal."""
    recency_window = "PARTITION BY opportunity_id ORDER BY scored_at DESC"
    return (
        entries_df.selectExpr("*", f"row_number() OVER ({recency_window}) AS _age")
        .filter("_age = 1")
        .drop("_age")
    )


def compute_calibration_by_lead_time(resolved_df: DataFrame) -> DataFrame:
    """Compute predicted and actual win rates per model, days-to-close bucket and probability bin of width 0.1."""
    when_clauses = " ".join(
        f"WHEN lead_days >= {days} THEN {days}" for days in reversed(LEAD_TIME_EDGES)
    )
    return resolved_df.groupBy(
        "model_used",
        *aliased_columns(
            lead_from=f"CASE {when_clauses} END", bin=probability_bin("win_probability")
        ),
    ).agg(
        *aliased_columns(
            n="count(*)",
            n_deals="count(DISTINCT opportunity_id)",
            mean_predicted="avg(win_probability)",
            actual_win_rate="avg(label_won)",
        )
    )


def compute_decile_gains(entries_df: DataFrame) -> DataFrame:
    """Compute eventual wins and their cumulative share per scoring day and score decile."""
    ranked_df = with_running_totals(
        entries_df.select(
            "scored_at", "win_probability", "opportunity_id", "label_won"
        ),
        ["scored_at"],
        ["win_probability DESC", "opportunity_id"],
        running={"place": "1"},
        totals={"day_size": "1"},
    )
    cumulative_wins = "sum(wins) OVER (PARTITION BY scored_at ORDER BY decile)"
    return (
        ranked_df.groupBy(
            "scored_at",
            *aliased_columns(decile="int(10 * (place - 1) DIV day_size) + 1"),
        )
        .agg(
            *aliased_columns(
                n="count(*)",
                resolved="count(label_won)",
                wins="count_if(label_won = 1)",
                min_probability="min(win_probability)",
            )
        )
        .selectExpr(
            "*",
            f"try_divide({cumulative_wins}, sum(wins) OVER (PARTITION BY scored_at)) AS cumulative_win_share",
        )
    )


def compute_score_changes(entries_df: DataFrame, threshold: float) -> DataFrame:
    """Compare each entry with the deal's previous one, reporting score changes, prediction flips and model changes."""
    deal_window = "OVER (PARTITION BY opportunity_id ORDER BY scored_at)"
    threshold_expr = double(threshold)
    return (
        entries_df.selectExpr(
            "*",
            f"lag(scored_at) {deal_window} AS previous_scored_at",
            f"lag(win_probability) {deal_window} AS previous_probability",
            f"lag(model_used) {deal_window} AS previous_model",
            f"lag(model_trained_at) {deal_window} AS previous_trained_at",
            f"max(win_probability) {deal_window} AS peak_probability",
        )
        .filter("previous_scored_at IS NOT NULL")
        .selectExpr(
            "opportunity_id",
            "scored_at",
            "previous_scored_at",
            "previous_probability",
            "win_probability",
            "win_probability - previous_probability AS probability_change",
            "peak_probability",
            f"""CASE WHEN (previous_probability > {threshold_expr}) = (win_probability > {threshold_expr}) THEN 'none'
                     WHEN win_probability > {threshold_expr} THEN 'to_win' ELSE 'to_lose' END AS flip""",
            """CASE WHEN model_used <> previous_model THEN 'rerouted'
                    WHEN model_trained_at <> previous_trained_at THEN 'retrained' ELSE 'none' END AS model_change""",
        )
    )


def compute_distribution_drift(entries_df: DataFrame) -> DataFrame:
    """Compute deal turnover and score drift (PSI) between each model's consecutive scoring days.

    A deal is retained if the model last scored it on the model's previous scoring day. Counting entries
    by their last-seen date therefore avoids a self-join between consecutive days.
    """
    bucket_counts = {
        f"bucket_{i}": f"count_if(bucket = {i})"
        for i in range(1, len(SCORE_BUCKETS) + 1)
    }
    model_window = "OVER (PARTITION BY model_used ORDER BY scored_at)"
    psi = " + ".join(
        psi_term(f"lag({name} / n) {model_window}", f"{name} / n")
        for name in bucket_counts
    )
    retained_count = "IF(latest_seen = previous_scored_at, n_latest_seen, 0)"
    return (
        entries_df.selectExpr(
            "*",
            f"{score_bucket('win_probability')} AS bucket",
            "lag(scored_at) OVER (PARTITION BY opportunity_id, model_used ORDER BY scored_at) AS last_seen",
        )
        .groupBy("model_used", "scored_at", "last_seen")
        .agg(
            *aliased_columns(
                n="count(*)", probability="sum(win_probability)", **bucket_counts
            )
        )
        .groupBy("model_used", "scored_at")
        .agg(
            *sums("n", "probability", *bucket_counts),
            *aliased_columns(
                latest_seen="max(last_seen)", n_latest_seen="max_by(n, last_seen)"
            ),
        )
        .selectExpr(
            "*",
            f"lag(scored_at) {model_window} AS previous_scored_at",
            f"lag(n) {model_window} AS previous_n",
            f"{psi} AS shift",
        )
        .selectExpr(
            "model_used",
            "scored_at",
            "n",
            "probability / n AS mean_probability",
            "previous_scored_at",
            f"IF(previous_n IS NULL, NULL, n - {retained_count}) AS entered",
            f"previous_n - {retained_count} AS departed",
            "IF(previous_n IS NULL, NULL, shift) AS psi",
        )
    )


def forecast_by_owner(entries_df: DataFrame, opportunities_df: DataFrame) -> DataFrame:
    """Compute expected wins, expected amount and the top-scoring deal per current owner from one day's entries."""
    return (
        entries_df.join(
            opportunities_df.select("opportunity_id", "owner_id", "amount"),
            "opportunity_id",
        )
        .groupBy("owner_id")
        .agg(
            *aliased_columns(
                n="count(*)",
                expected_wins="sum(win_probability)",
                expected_amount="sum(win_probability * coalesce(amount, 0))",
                deals_without_amount="count_if(coalesce(amount, 0) = 0)",
                best_opportunity_id="min_by(opportunity_id, struct(-win_probability, opportunity_id))",
            )
        )
    )
