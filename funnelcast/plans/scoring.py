"""Jobs that score open deals and build reports from the scores."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelcast.columns import MODELS
from funnelcast.errors import MissingInputError
from funnelcast.functions.sql import aliased_columns
from funnelcast.models.bundle import ModelBundles
from funnelcast.models.scoring import score, score_routed_rows
from funnelcast.operators import routing, score_reports
from funnelcast.operators.model_rows import filter_by_models
from funnelcast.operators.ordering import with_rank
from funnelcast.operators.scenarios import compute_scenario_effects, with_scenarios
from funnelcast.plans.run import ResumableRun, Run
from funnelcast.runtime import checkpoint, run_concurrently
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources.csv_files import write_csv
from funnelcast.sources.releases import Release, Releases
from funnelcast.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def score_open_deals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Gate, route, score and rank all open deals.

    Publishes a ``scored`` release containing ``deals`` (the features and scores for each route) and the CSV files
    ``scores`` and ``alerts``. If the run fails, the last release stays current. Quarantines duplicate IDs in
    ``quarantine/open_export`` and appends to ``prediction_log``.
    """
    run = ResumableRun(spark, data_dir, settings, "scoring")
    ranked = run_scoring_steps(run)
    run.finish()
    return ranked


def scoring_releases(spark: SparkSession, output_dir: str) -> Releases:
    """Return the scoring releases in ``output_dir``. Each release's ``notes`` hold the row count per route."""
    return Releases(spark, f"{output_dir}/scored", "the scored open deals")


def run_scoring_steps(run: ResumableRun) -> DataFrame:
    """Run the steps of ``score_open_deals`` and return the ranked scores."""
    routed = ranked = None

    def rank_deals() -> DataFrame:
        return with_rank(
            _build_score_sheet(run, routing.get_scored_deals(routed)),
            score_reports.RANKING_ORDER,
        )

    def write_ranking(release_dir: str) -> None:
        nonlocal ranked
        write_csv(ranked := rank_deals(), f"{release_dir}/scores")

    def write_release(release_dir: str) -> dict[str, int]:
        nonlocal routed
        routed = _write_routed_deals(run, release_dir)
        return run_concurrently(
            lambda: _audit_routes(run, routed),
            lambda: write_ranking(release_dir),
            lambda: write_csv(
                score_reports.build_alerts(
                    routing.get_gated_deals(routed), run.settings.today
                ),
                f"{release_dir}/alerts",
            ),
        )[0]

    release = scoring_releases(run.spark, run.path()).publish(write_release, run.id)
    if routed is None:
        # This run published its release before it was interrupted, so read it back.
        routed = _read_routed_deals(run, release.path)
        ranked = rank_deals()
    run.prediction_log.append(
        score_reports.build_log_rows(
            routing.get_scored_deals(routed), run.settings.today
        ),
        run.id,
    )
    return ranked


def load_published_scores(run: Run) -> DataFrame:
    """Load the scored deals from the latest scoring release in the output directory. Raises if there is none.

    If no output directory is configured, the deals are first scored into a run-specific directory.
    """
    return routing.get_scored_deals(
        _read_routed_deals(run, _publish_scoring_release(run).path)
    )


def reassignment_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the open deals owned by a former employee. Writes ``reports/alerts``."""
    run = Run(spark, data_dir, settings)
    alerts = checkpoint(score_reports.build_alerts(run.open_deals(), settings.today))
    run.published_report("alerts").publish(alerts)
    return alerts


def priority_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the open deals with the highest win probability for the sales team. Writes ``reports/priority_list``."""
    run = Run(spark, data_dir, settings)
    return publish_priority_list(run, _build_score_sheet(run, _get_current_scores(run)))


def publish_priority_list(run: Run, sheet: DataFrame) -> DataFrame:
    """Publish the top deals of a score sheet in rank order."""
    top_deals = score_reports.priority_deals(
        sheet, run.settings.thresholds.priority_deals
    )
    return run.report(top_deals, "priority_list", ["rank"])


def summarize_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise a published scoring run by score bucket, model and stage. Writes ``reports/priority_list``."""
    run = Run(spark, data_dir, settings)
    release = _publish_scoring_release(run)
    sheet = _build_score_sheet(
        run, routing.get_scored_deals(_read_routed_deals(run, release.path))
    )
    publish_priority_list(run, sheet)
    return score_reports.score_summary(
        sheet, sum(map(release.notes.get, MODELS)), release.notes[routing.GATED]
    )


def segment_risk_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the risk in a published scoring run by vertical and initiative.

    Writes ``reports/segment_risk``.
    """
    run = Run(spark, data_dir, settings)
    return publish_segment_risk(
        run, _build_score_sheet(run, load_published_scores(run))
    )


def publish_segment_risk(run: Run, sheet: DataFrame) -> DataFrame:
    """Aggregate a score sheet by segment and publish it, highest risk first within each vertical."""
    segments = score_reports.with_risk_rank(
        score_reports.aggregate_segment_scores(sheet, run.settings.thresholds.min_bin)
    )
    return run.report(segments, "segment_risk", ["vertical", "risk_rank"])


def extreme_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the lowest- and highest-scoring segments that meet the minimum sample size."""
    run = Run(spark, data_dir, settings)
    segments = score_reports.aggregate_segment_scores(
        _build_score_sheet(run, _get_current_scores(run)), settings.thresholds.min_bin
    )
    return score_reports.get_top_and_bottom_segments(
        checkpoint(segments), settings.thresholds.extreme_segments
    )


def deal_what_if_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each open deal's score change given one more call, meeting or executive, or a one-month delay."""
    bundles, deals = _load_bundles_and_deals(Run(spark, data_dir, settings))
    scenarios = with_scenarios(deals, settings.snapshots.max_age_days)
    return compute_scenario_effects(
        _score_ungated(scenarios, bundles, ["opportunity_id", "scenario"])
    )


def prediction_log_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append today's scores to ``prediction_log`` and summarise the full log by date and model version.

    A new log is seeded from the input table of the same name. A second run on the same day appends
    again, but an interrupted run that is resumed is logged only once.
    """
    run = ResumableRun(spark, data_dir, settings, "log-scores")
    prediction_log = run.prediction_log
    steps = {
        "log_scores": lambda: prediction_log.append(
            score_reports.build_log_rows(_get_current_scores(run), settings.today),
            run.id,
        )
    }
    if not run.reuses("log"):
        steps["import_history"] = lambda: prediction_log.append(
            run.table("prediction_log"), "imported"
        )
    run.steps(**steps)
    run.finish()
    return (
        prediction_log.read()
        .groupBy("scored_at", "model_used", "model_trained_at")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                n_deals="count(DISTINCT opportunity_id)",
                mean_probability="avg(win_probability)",
                mean_raw_score="avg(raw_score)",
            )
        )
    )


def require_routed_bundles(bundles: ModelBundles, deals: DataFrame) -> ModelBundles:
    """Return ``bundles``, raising if any ungated deal is routed to a model that has no bundle."""
    missing = [model for model in MODELS if model not in bundles]
    if (
        missing
        and not filter_by_models(deals.filter("NOT is_gated"), missing).isEmpty()
    ):
        raise MissingInputError(f"no saved bundle for {', '.join(missing)}")
    for name, bundle in bundles.items():
        if bundle.calibrator is None:
            log.warning(
                "%s is not calibrated; its win probabilities are raw scores", name
            )
    return bundles


def _build_score_sheet(run: Run, scored: DataFrame) -> DataFrame:
    return score_reports.build_score_sheet(
        scored, run.settings.thresholds.win_probability
    )


def _publish_scoring_release(run: Run) -> Release:
    releases = scoring_releases(run.spark, run.path())
    if run.settings.output_dir:
        return releases.get()
    return releases.publish(
        lambda release_dir: _audit_routes(run, _write_routed_deals(run, release_dir)),
        run.id,
    )


def _audit_routes(run: Run, routed: DataFrame) -> dict[str, int]:
    """Count rows per route and quarantine rejected rows. In strict mode, raise if any row was rejected."""
    counts = routing.count_by_route(routed)
    run.set_aside("open", routing.get_rejected_rows(routed), counts[routing.REJECTED])
    return counts


def _read_routed_deals(run: Run, release_dir: str) -> DataFrame:
    return read_table(run.spark, f"{release_dir}/deals", "the scored open deals")


def _get_current_scores(run: Run) -> DataFrame:
    """Return the published scores if they are reused, otherwise compute scores without the feature columns."""
    if run.reuses("scores"):
        return load_published_scores(run)
    bundles, deals = _load_bundles_and_deals(run)
    return _score_ungated(
        deals,
        bundles,
        [*score_reports.SCORE_DETAIL_COLUMNS, *score_reports.QUEUE_FLAGS],
    )


def _write_routed_deals(run: Run, release_dir: str) -> DataFrame:
    """Clean, route, score and write the open export in a single full scan."""
    settings = run.settings
    bundles, deals = run_concurrently(
        lambda: run.available_bundles(MODELS),
        lambda: routing.with_routes(
            run.checked_export("open"), settings.snapshots, settings.own_columns
        ),
    )
    scored = score_routed_rows(deals, require_routed_bundles(bundles, deals))
    return write_table(scored, f"{release_dir}/deals", {"route": MODELS})


def _score_ungated(
    deals: DataFrame, bundles: ModelBundles, keep: Sequence[str]
) -> DataFrame:
    return score(deals.filter("NOT is_gated"), bundles, keep)


def _load_bundles_and_deals(run: Run) -> tuple[ModelBundles, DataFrame]:
    bundles, deals = run_concurrently(
        lambda: run.available_bundles(MODELS), run.open_deals
    )
    return require_routed_bundles(bundles, deals), deals
