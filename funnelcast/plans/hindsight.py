"""Measure how much look-ahead bias inflates model metrics.

The models are trained on closing-day features, but score deals that are still open.
Three variants are evaluated on the same monthly snapshots of the eval deals:

- ``closing_day``: the standard models on the deal's final features, as in regular evaluation;
- ``replayed``: the same models on the features as of each month, as in production;
- ``point_in_time``: a single model trained directly on monthly snapshots.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelcast.columns import MODELS
from funnelcast.functions.dates import month_start, month_starts
from funnelcast.functions.sql import quote
from funnelcast.models.bundle import ModelBundles
from funnelcast.models.encoding import label_totals
from funnelcast.models.scoring import model_by_model, score
from funnelcast.operators import extracts
from funnelcast.operators.activity import union_activities
from funnelcast.operators.backfill import monthly_states
from funnelcast.operators.cleaning import prepare_closed_deals, prepare_open_deals
from funnelcast.operators.metrics import (
    compute_classification_metrics,
    select_routed_rows,
)
from funnelcast.operators.model_rows import model_rows
from funnelcast.operators.splitting import with_period, with_split
from funnelcast.plans.run import Run
from funnelcast.plans.training import fit_calibrated, learnable, learning_rows
from funnelcast.runtime import (
    checkpoint,
    run_concurrently,
    stored,
    union_all,
    wide_rows,
)
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources.bundles import save_bundles
from funnelcast.sources.schemas import CRM_SOURCES
from funnelcast.sources.tables import write_table

_POINT_IN_TIME_MODEL = "point_in_time"
_STATE_FEATURES = (
    "current_stage",
    "max_stage_reached",
    "days_open",
    "tasks_so_far",
    "meetings_so_far",
)
_DEAL_FEATURES = ("vertical", "sector", "record_type_name", "headcount")


@wide_rows()
def point_in_time_training(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on monthly snapshots and on closing-day features, and compare the models to measure look-ahead bias.

    Covers the last twelve months. Writes the labelled snapshots and the three bundles under ``hindsight``, separate
    from the serving models, and the comparison to ``reports/hindsight``.
    """
    run = Run(spark, data_dir, settings)
    rules = settings.crm
    today = settings.today
    crm = dict(zip(CRM_SOURCES, run.tables(*CRM_SOURCES)))
    months = month_starts(month_start(today, -11), today)
    eligibility = extracts.classify_deal_eligibility(
        crm["opportunities"], crm["stage_history"], rules, today
    )
    closed_deals = stored(
        with_period(
            eligibility.filter(f"closed_status = {quote(extracts.INCLUDED)}"),
            settings.windows,
            ["pool", "eval"],
        )
    )
    extract = stored(extracts.closed_extract(closed_deals, crm, rules, today))
    deals = with_split(
        prepare_closed_deals(with_period(extract, settings.windows)), settings.split
    )
    monthly_snapshots = monthly_states(
        closed_deals,
        crm["stage_history"],
        union_activities(crm["tasks"], crm["meetings"], rules),
        months[0],
        months[-1],
    )
    labelled = monthly_snapshots.join(
        deals.select("opportunity_id", "label_won", "split", *_DEAL_FEATURES),
        "opportunity_id",
    )
    weighted = labelled.selectExpr(
        "*", "1D / count(*) OVER (PARTITION BY opportunity_id) AS sample_weight"
    )
    snapshots = write_table(weighted, run.path("hindsight", "states"))

    snapshot_rows = snapshots.selectExpr(
        "*",
        f"{quote(_POINT_IN_TIME_MODEL)} AS model_name",
        "days_open AS snapshot_age_days",
    )
    closing_rows = model_rows(deals, settings.snapshots)
    bundles, replayed_extracts = run_concurrently(
        lambda: _train(run, union_all(closing_rows, snapshot_rows)),
        lambda: stored(
            extracts.build_open_extracts_as_of(
                closed_deals.filter("period = 'eval'"), crm, rules, months
            )
        ),
    )
    replayed_rows = prepare_open_deals(
        replayed_extracts.selectExpr(
            "* EXCEPT (owner_is_active)", "1 AS owner_is_active"
        ),
        settings.snapshots,
    )

    def predict(variant: str, rows: DataFrame, join_keys: list[str]) -> DataFrame:
        variant_bundles = {
            name: bundle
            for name, bundle in bundles.items()
            if (name == _POINT_IN_TIME_MODEL) == (variant == _POINT_IN_TIME_MODEL)
        }
        scored = model_by_model(score, rows, variant_bundles, join_keys)
        return (
            snapshots.filter("split = 'eval'")
            .join(scored, join_keys, "left")
            .selectExpr(
                f"{quote(variant)} AS variant",
                "opportunity_id",
                "as_of",
                "label_won",
                "sample_weight",
                "win_probability",
            )
        )

    predictions = union_all(
        predict(
            _POINT_IN_TIME_MODEL,
            snapshot_rows.filter("split = 'eval'"),
            ["opportunity_id", "as_of"],
        ),
        predict(
            "closing_day",
            select_routed_rows(closing_rows.filter("split = 'eval'")),
            ["opportunity_id"],
        ),
        predict("replayed", replayed_rows, ["opportunity_id", "as_of"]),
    )
    return _with_variant_roc_auc(run, checkpoint(predictions))


def _train(run: Run, rows: DataFrame) -> ModelBundles:
    settings = run.settings
    features = {model: settings.features.of(model) for model in MODELS} | {
        _POINT_IN_TIME_MODEL: (*_STATE_FEATURES, *_DEAL_FEATURES)
    }
    rows = learning_rows(rows.filter("split <> 'eval'"), features)
    totals = (
        label_totals(rows.filter(f"split = '{split}'"), list(features))
        for split in ("train", "test")
    )
    bundles = fit_calibrated(
        rows, learnable(features, *totals), settings.boosting, settings.calibration
    )
    save_bundles(run.spark, bundles, run.path("hindsight", "models"))
    return bundles


def _with_variant_roc_auc(run: Run, predictions: DataFrame) -> DataFrame:
    scored = predictions.filter("win_probability IS NOT NULL")
    threshold = run.settings.thresholds.win_probability
    gap_expr = "roc_auc - max(IF(variant = 'closing_day', roc_auc, NULL)) OVER () AS gap_to_closing_day"
    variant_metrics = compute_classification_metrics(
        scored, ["variant"], threshold, weight="sample_weight"
    )
    comparison = run.report(
        variant_metrics.selectExpr("variant", "roc_auc", "auc_pr", gap_expr),
        "hindsight",
        ["variant"],
    )
    return predictions.join(comparison.select("variant", "roc_auc"), "variant", "left")
