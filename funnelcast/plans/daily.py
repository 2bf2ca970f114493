"""Daily scoring that backfills missed days, using point-in-time data as of the start of each day."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelcast.columns import MODELS
from funnelcast.errors import SettingsError
from funnelcast.models.scoring import score
from funnelcast.operators import score_reports
from funnelcast.operators.cleaning import prepare_open_deals
from funnelcast.operators.extracts import build_open_extracts_as_of
from funnelcast.operators.history import get_tracked_deals
from funnelcast.operators.model_rows import filter_by_models
from funnelcast.operators.score_changes import explain_score_changes
from funnelcast.plans.run import Run
from funnelcast.plans.scoring import require_routed_bundles
from funnelcast.runtime import run_concurrently, stored, union_all
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources.schemas import CRM_SOURCES
from funnelcast.sources.tables import overwrite_partitions

_DAY = timedelta(days=1)
_LOG_PREFIX = "day-"
_STATE_COLUMNS = [
    "max_stage_reached",
    "days_open",
    "cycle_length_days",
    "backward_move_count",
    "acct_total_activity",
]


def scheduled_scoring_runs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first_day: date | None = None,
) -> DataFrame:
    """Score open deals for each day from ``first_day`` to today, using ages, stages and activity as of that day.

    By default, covers the last seven days and any days since the last logged one.
    Overwrites those days' partitions in ``daily/extracts``, ``daily/scores`` and ``daily/alerts``, and appends
    each day to ``prediction_log`` exactly once.
    """
    run = Run(spark, data_dir, settings)
    logged_days = [
        name.removeprefix(_LOG_PREFIX)
        for name in run.prediction_log.batches()
        if name.startswith(_LOG_PREFIX)
    ]
    default_start = min(
        [
            settings.today - 6 * _DAY,
            *(date.fromisoformat(day) + _DAY for day in logged_days[-1:]),
        ]
    )
    return score_days(run, first_day or default_start, settings.today)


def score_days(
    run: Run, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Score and publish each day from ``first`` to ``last`` inclusive, defaulting to the current system date.

    Days are logged in order as the final step, so retrying an interrupted call neither skips nor duplicates a day.
    """
    settings, last = run.settings, last or date.today()
    days = [
        last - offset * _DAY for offset in range((last - (first or last)).days, -1, -1)
    ]
    if not days:
        raise SettingsError(f"the first day, {first}, lies after the last, {last}")
    extracts = overwrite_partitions(
        _build_extracts(run, days), run.path("daily", "extracts"), "as_of", days
    )
    deals = prepare_open_deals(extracts, settings.snapshots)
    bundles = require_routed_bundles(run.available_bundles(MODELS), deals)
    scored = score(
        deals.filter("NOT is_gated"),
        bundles,
        ["as_of", "opportunity_id", "current_stage_name", *_STATE_COLUMNS],
    )
    alerts = union_all(
        *(score_reports.build_alerts(_filter_by_day(deals, day), day) for day in days)
    )
    scores, _ = run_concurrently(
        lambda: overwrite_partitions(
            scored, run.path("daily", "scores"), "as_of", days
        ),
        lambda: overwrite_partitions(
            alerts, run.path("daily", "alerts"), "alert_date", days
        ),
    )
    for day in days:
        run.prediction_log.append(
            score_reports.build_log_rows(_filter_by_day(scores, day), day),
            f"{_LOG_PREFIX}{day}",
        )
    return union_all(
        scores,
        deals.filter("is_gated").select("as_of", "opportunity_id", *_STATE_COLUMNS),
    ).selectExpr(
        "as_of AS scored_at",
        "opportunity_id",
        "IF(model_name IS NULL, 'reassign', 'scored') AS status",
        *(
            f"bigint({name}) AS {name}" if name == "backward_move_count" else name
            for name in _STATE_COLUMNS
        ),
        "model_name AS model_used",
        "raw_score",
        "win_probability",
    )


def score_change_reasons(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    before: date | None = None,
    after: date | None = None,
    reasons: int = 5,
) -> DataFrame:
    """Explain each open deal's score change between two dates by the features whose attributions changed most.

    The dates default to today and a week earlier. Deals are reconstructed as of the start of each date, and those
    scored on both get up to ``reasons`` rows. Writes ``reports/score_changes``.
    """
    run, after = Run(spark, data_dir, settings), after or settings.today
    before = before or after - 7 * _DAY
    if before >= after or reasons < 1:
        raise SettingsError(
            "a comparison needs a day before the other, and at least one reason per deal"
        )
    bundles, extracts = run_concurrently(
        run.bundles, lambda: stored(_build_extracts(run, [before, after]))
    )
    deals = filter_by_models(
        prepare_open_deals(extracts, settings.snapshots).filter("NOT is_gated"),
        settings.models,
    )
    changes = explain_score_changes(
        _filter_by_day(deals, before), _filter_by_day(deals, after), bundles, reasons
    )
    return run.report(changes, "score_changes", ["opportunity_id", "rank"])


def _build_extracts(run: Run, days: Sequence[date]) -> DataFrame:
    table_names = [name for name in CRM_SOURCES if name != "stage_transitions"]
    crm_tables = dict(zip(table_names, run.tables(*table_names)))
    tracked = get_tracked_deals(
        crm_tables["opportunities"], crm_tables["stage_history"], run.settings.crm
    )
    return build_open_extracts_as_of(tracked, crm_tables, run.settings.crm, days)


def _filter_by_day(df: DataFrame, day: date) -> DataFrame:
    return df.filter(f"as_of = DATE '{day}'")
