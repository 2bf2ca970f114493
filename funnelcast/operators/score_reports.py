"""Scoring reports for sales managers: scores, alerts, the priority list and risk by segment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.columns import SUSPECT
from funnelcast.functions.numeric import SCORE_BUCKETS, double, score_bucket
from funnelcast.functions.sql import aliased_columns, quote, quote_all, rounded_sort_key
from funnelcast.functions.text import initiative_label
from funnelcast.operators.ordering import to_sort_columns, with_running_totals
from funnelcast.runtime import create_local_df, union_all
from funnelcast.sources.schemas import PREDICTION_LOG

# Message for reassignment alerts.
ALERT_TEXT = "Owner is an inactive user - reassign; no prediction until an active owner is assigned"

RANKING_ORDER = ("win_probability DESC", "opportunity_id")

_DEAL_COLUMNS = (
    "opportunity_id",
    "account_id",
    "vertical",
    "initiative",
    "current_stage_name",
)
SCORE_DETAIL_COLUMNS = (
    *_DEAL_COLUMNS,
    "max_stage_reached",
    "amount",
    "days_open",
    "owner_name",
)
QUEUE_FLAGS = ("is_prospect_desk", "is_dead_queue")


def build_alerts(open_deals: DataFrame, today: date) -> DataFrame:
    """Build alerts for gated deals, which are not scored until they are reassigned."""
    return open_deals.filter("is_gated").selectExpr(
        *_DEAL_COLUMNS,
        "owner_name",
        "amount",
        "days_open",
        f"{quote(ALERT_TEXT)} AS alert",
        f"DATE '{today}' AS alert_date",
    )


def predicted_outcome(probability: str, threshold: float) -> str:
    """Return a SQL expression that yields 'Win' above the threshold and 'Lose' otherwise."""
    return f"IF({probability} > {double(threshold)}, 'Win', 'Lose')"


def build_score_sheet(scored: DataFrame, threshold: float) -> DataFrame:
    """Format scored deals for publishing. A probability of exactly ``threshold`` predicts a loss."""
    return scored.selectExpr(
        *SCORE_DETAIL_COLUMNS,
        "model_name AS model_used",
        "win_probability",
        "raw_score",
        f"{predicted_outcome('win_probability', threshold)} AS predicted_outcome",
        *QUEUE_FLAGS,
    )


def build_log_rows(scored: DataFrame, today: date) -> DataFrame:
    """Project scored deals onto the prediction log schema."""
    dated = scored.selectExpr(
        "*", "model_name AS model_used", f"DATE '{today}' AS scored_at"
    )
    return dated.selectExpr(*PREDICTION_LOG)


def get_top_n(df: DataFrame, order_by: tuple[str, ...], top_n: int) -> DataFrame:
    """Return the first ``top_n`` rows with their ``rank``. Each task keeps only its top rows, avoiding a full sort."""
    top_rows = df.orderBy(*to_sort_columns(order_by)).limit(top_n)
    return top_rows.selectExpr(
        "*", f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS rank"
    )


def priority_deals(score_sheet: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` deals with the highest win probability."""
    return get_top_n(score_sheet, RANKING_ORDER, top_n).withColumn(
        "rank", F.expr("bigint(rank)")
    )


def score_summary(
    score_sheet: DataFrame, scored_count: int, gated_count: int
) -> DataFrame:
    """Aggregate deal count, mean probability and predicted wins by score bucket, model, stage and overall."""
    groups_sql = f"""stack(6,
        'bucket', element_at(array({quote_all(SCORE_BUCKETS.values())}), {score_bucket("win_probability")}),
        'model', model_used,
        'stage', current_stage_name,
        'total', 'scored',
        'total', IF(is_prospect_desk = 1, 'prospect_desk', NULL),
        'total', IF(is_dead_queue = 1, 'dead_queue', NULL)) AS (section, label)"""
    stacked = score_sheet.selectExpr(
        groups_sql,
        "1L AS n",
        "win_probability",
        "int(predicted_outcome = 'Win') AS wins",
    )
    required_groups = [("bucket", label) for label in SCORE_BUCKETS.values()]
    required_groups += [
        ("total", label) for label in ("scored", "prospect_desk", "dead_queue")
    ]
    default_rows = create_local_df(
        score_sheet.sparkSession,
        [
            {"section": section, "label": label, "n": 0, "wins": 0}
            for section, label in required_groups
        ]
        + [{"section": "total", "label": "gated", "n": gated_count}],
        "section string, label string, n bigint, wins int",
    )
    return (
        union_all(stacked.filter("label IS NOT NULL"), default_rows)
        .groupBy("section", "label")
        .agg(
            *aliased_columns(
                n="sum(n)",
                pct_of_scored=f"try_divide(100 * sum(IF(wins IS NULL, NULL, n)), {scored_count}L)",
                mean_probability="avg(win_probability)",
                predicted_wins="sum(wins)",
            )
        )
    )


def aggregate_segment_scores(score_sheet: DataFrame, min_deals: int) -> DataFrame:
    """Aggregate scores by vertical and initiative. Small segments are flagged as low confidence, not dropped."""
    return score_sheet.groupBy("vertical", initiative_label().alias("initiative")).agg(
        *aliased_columns(
            n="count(*)",
            avg_win_prob="avg(win_probability)",
            pct_predicted_lost="avg(int(predicted_outcome = 'Lose'))",
            pct_suspect_model=f"avg(int(model_used = {quote(SUSPECT)}))",
            low_confidence=f"count(*) < {min_deals}",
        )
    )


def with_risk_rank(segments: DataFrame) -> DataFrame:
    """Rank the initiatives within each vertical by ascending mean win probability."""
    ranked = with_running_totals(
        _with_strength(segments),
        ["vertical"],
        ["strength", "initiative"],
        {"place": "1"},
    )
    return ranked.selectExpr(*segments.columns, "int(place) AS risk_rank")


def get_top_and_bottom_segments(segments: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` riskiest and ``top_n`` strongest segments, excluding low-confidence ones."""
    eligible = _with_strength(segments).filter("NOT low_confidence")
    rankings = (
        get_top_n(eligible, (sort_key, "vertical", "initiative"), top_n).selectExpr(
            f"{quote(name)} AS list_name",
            "rank",
            "vertical",
            "initiative",
            "n",
            "avg_win_prob",
        )
        for name, sort_key in (("riskiest", "strength"), ("strongest", "strength DESC"))
    )
    return union_all(*rankings)


def _with_strength(segments: DataFrame) -> DataFrame:
    return segments.selectExpr("*", f"{rounded_sort_key('avg_win_prob')} AS strength")
