"""Win/loss explanations for open and historical deals, per segment and per deal.

``direction`` is 'win', 'loss' or 'both'. Open deals are classified by win probability, and a deal exactly at
the threshold is excluded from both directions. Historical deals are classified by their label.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from funnelcast.errors import MissingInputError
from funnelcast.functions.numeric import double
from funnelcast.functions.sql import quote_all
from funnelcast.functions.text import initiative_label
from funnelcast.models.bundle import ModelBundles
from funnelcast.models.scoring import explain, with_scores
from funnelcast.operators import explanations
from funnelcast.operators.model_rows import filter_by_models
from funnelcast.plans.run import Run
from funnelcast.plans.scoring import load_published_scores
from funnelcast.runtime import checkpoint, run_concurrently
from funnelcast.settings import DEFAULTS, Settings, require_choice

log = logging.getLogger(__name__)

_DIRECTIONS = {"win": ("win",), "loss": ("loss",), "both": ("win", "loss")}
_SEGMENT_ORDER = ["level <> 'overall'", "vertical", "level DESC", "initiative"]
_DEAL_COLUMNS = ["account_id", "vertical", "initiative", "current_stage_name"]


def deal_attributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each open deal's margin exactly into a base value and one SHAP value per feature."""
    run = Run(spark, data_dir, settings)
    bundles, deals = _load_bundles_and_open_deals(run, stored=run.reuses("scores"))
    attributions = explanations.explode_attributions(
        explain(deals, bundles, ["opportunity_id"]), bundles
    )
    return attributions.select(
        "opportunity_id", "feature", "model_name", "shap_value", "base_value", "margin"
    )


def open_segment_reasons(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    direction: str = "both",
) -> DataFrame:
    """Rank predicted win/loss reasons per segment for the published open deals. Writes ``reports/open_reasons``."""
    return _explain_open_deals(
        Run(spark, data_dir, settings), direction, stored=True
    ).by_segment()


def historical_segment_reasons(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    direction: str = "both",
) -> DataFrame:
    """Rank win/loss reasons per segment for historical deals. Writes ``reports/historical_reasons``."""
    return _explain_historical_deals(
        Run(spark, data_dir, settings), direction
    ).by_segment()


def open_reason_bins(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    direction: str = "both",
) -> DataFrame:
    """Break down each segment's top reasons by feature value bin for open deals.

    Writes ``reports/open_reason_bins``.
    """
    return (
        _explain_open_deals(Run(spark, data_dir, settings), direction, with_values=True)
        .by_bin()
        .drop("bin_label")
    )


def historical_reason_bins(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    direction: str = "both",
) -> DataFrame:
    """Break down each segment's top reasons by feature value bin for historical deals.

    Writes ``reports/historical_reason_bins``.
    """
    return (
        _explain_historical_deals(
            Run(spark, data_dir, settings), direction, with_values=True
        )
        .by_bin()
        .drop("bin_label")
    )


def deal_top_reasons(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    direction: str = "both",
) -> DataFrame:
    """List the top reasons for each open deal's predicted outcome. Writes ``reports/deal_reasons``."""
    return _explain_open_deals(Run(spark, data_dir, settings), direction).by_deal()


def reason_briefing(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    population: str = "open",
    direction: str = "both",
) -> DataFrame:
    """Write all reason reports for the 'open' or 'historical' population, computing attributions only once.

    Returns one row per segment and top reason, with its highest-impact value bin.
    """
    explainers = {"open": _explain_open_deals, "historical": _explain_historical_deals}
    require_choice("population", population, explainers)
    deals = explainers[population](
        Run(spark, data_dir, settings), direction, with_values=True
    )
    deals = replace(deals, explained=checkpoint(deals.explained))
    extra_reports = [deals.by_deal] if population == "open" else []
    segments, bins, *_ = run_concurrently(
        deals.by_segment, deals.by_bin, *extra_reports
    )
    join_keys = [*explanations.SEGMENT_KEYS, "feature"]
    top_bins = bins.filter("bin_rank = 1").selectExpr(
        *join_keys, "bin", "n AS bin_n", "mean_shap AS bin_mean_shap"
    )
    return segments.join(top_bins, join_keys)


@dataclass(frozen=True)
class _ExplainedDeals:
    """Deals with attributions and a direction, used to build the segment, bin and deal reports."""

    run: Run
    name: str
    direction: str
    bundles: ModelBundles
    explained: DataFrame

    def by_segment(self) -> DataFrame:
        aggregates = explanations.aggregate_segment_attributions(
            self.explained, self.bundles, by_value=False
        )
        reasons = explanations.rank_segment_reasons(
            aggregates, self.run.settings.thresholds.min_segment
        )
        return self._publish(
            reasons,
            f"{self.name}_reasons",
            [*_SEGMENT_ORDER, "rank"],
            {"mean_signed_shap": 5},
        )

    def by_bin(self) -> DataFrame:
        thresholds = self.run.settings.thresholds
        aggregates = checkpoint(
            explanations.aggregate_segment_attributions(
                self.explained, self.bundles, by_value=True
            )
        )
        reasons = explanations.rank_segment_reasons(aggregates, thresholds.min_segment)
        bins = explanations.rank_reason_bins(aggregates, reasons, thresholds)
        order_by = [*_SEGMENT_ORDER, "feature", "bin_rank"]
        return self._publish(
            bins, f"{self.name}_reason_bins", order_by, {"mean_shap": 4}
        )

    def by_deal(self) -> DataFrame:
        ranks = range(1, self.run.settings.thresholds.reasons_per_deal + 1)
        reasons = explanations.deal_reasons(
            self.explained, self.bundles, len(ranks)
        ).selectExpr(
            "opportunity_id",
            "direction",
            "model_name",
            *_DEAL_COLUMNS,
            "win_probability",
            *(f"reason_{rank}{suffix}" for rank in ranks for suffix in ("", "_shap")),
        )
        confidence_order = [
            "IF(direction = 'win', -win_probability, win_probability)",
            "opportunity_id",
        ]
        decimals = {f"reason_{rank}_shap": 4 for rank in ranks}
        published = self._publish(reasons, "deal_reasons", confidence_order, decimals)
        return published.withColumnRenamed("model_name", "model_used")

    def _publish(
        self,
        df: DataFrame,
        report_name: str,
        order_by: Sequence[str],
        decimals: Mapping[str, int],
    ) -> DataFrame:
        requested_partitions = {
            "direction": _DIRECTIONS[self.direction],
            "model_name": list(self.bundles),
        }
        df = self.run.report(
            df,
            report_name,
            order_by,
            list(requested_partitions),
            decimals,
            requested_partitions,
        )
        written_partitions = set(
            map(tuple, df.select(*requested_partitions).distinct().collect())
        )
        for direction, model in sorted(
            set(product(*requested_partitions.values())) - written_partitions
        ):
            log.warning(
                "the %s %s population of %s is empty; nothing written",
                self.name,
                direction,
                model,
            )
        return df


def _explain_historical_deals(
    run: Run, direction: str, with_values: bool = False
) -> _ExplainedDeals:
    require_choice("direction", direction, _DIRECTIONS)
    bundles, df = run.bundles_and_rows(run.fit_split)
    df = df.withColumn("initiative", initiative_label())
    df = _filter_by_direction(df, "IF(label_won = 1, 'win', 'loss')", direction)
    explained = explain(
        df,
        bundles,
        ["direction", "vertical", "initiative", "sample_weight"],
        with_values,
    )
    return _ExplainedDeals(run, "historical", direction, bundles, explained)


def _explain_open_deals(
    run: Run, direction: str, stored: bool = False, with_values: bool = False
) -> _ExplainedDeals:
    """Explain open deals, filtering on published probabilities if used, or else on scores from the same pass."""
    require_choice("direction", direction, _DIRECTIONS)
    stored = stored or run.reuses("scores")
    bundles, deals = _load_bundles_and_open_deals(run, stored)
    deals = deals.withColumn("initiative", initiative_label())
    passthrough_columns = ["opportunity_id", *_DEAL_COLUMNS]
    threshold = double(run.settings.thresholds.win_probability)
    direction_expr = f"CASE WHEN win_probability > {threshold} THEN 'win' WHEN win_probability < {threshold} THEN 'loss' END"
    if stored:
        filtered = _filter_by_direction(deals, direction_expr, direction)
        explained = explain(
            filtered,
            bundles,
            [*passthrough_columns, "win_probability", "direction"],
            with_values,
        )
    else:
        scored = with_scores(
            explain(deals, bundles, passthrough_columns, with_values), bundles
        )
        explained = _filter_by_direction(scored, direction_expr, direction)
    return _ExplainedDeals(
        run,
        "open",
        direction,
        bundles,
        explained.selectExpr("*", "1D AS sample_weight"),
    )


def _filter_by_direction(
    df: DataFrame, direction_expr: str, direction: str
) -> DataFrame:
    return df.selectExpr("*", f"{direction_expr} AS direction").filter(
        f"direction IN ({quote_all(_DIRECTIONS[direction])})"
    )


def _load_bundles_and_open_deals(
    run: Run, stored: bool
) -> tuple[ModelBundles, DataFrame]:
    """Load the model bundles and their deals, reading the published scores if ``stored`` and the export otherwise."""
    bundles, deals = run_concurrently(
        run.bundles,
        lambda: (
            load_published_scores(run)
            if stored
            else run.open_deals().filter("NOT is_gated")
        ),
    )
    deals = filter_by_models(deals, run.settings.models)
    if stored and run.settings.output_dir:
        for model, trained_at in (
            deals.select("model_name", "model_trained_at").distinct().collect()
        ):
            if trained_at != bundles[model].trained_at:
                raise MissingInputError(
                    f"the published scores need the {model} model of {trained_at}; see --reuse"
                )
    return bundles, deals
