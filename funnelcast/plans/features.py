"""Feature profiling, selection and preprocessing jobs."""

from pyspark.sql import DataFrame, SparkSession

from funnelcast.columns import FeatureLists, get_numeric_features
from funnelcast.functions.sql import aliased_columns
from funnelcast.models import encoding
from funnelcast.operators import diagnostics
from funnelcast.operators.binning import (
    CURATED_RANGES,
    aggregate_curated_bins,
    aggregate_feature_bins,
)
from funnelcast.operators.complementarity import rank_complementary_features
from funnelcast.operators.correlation import compute_pair_moments, find_redundant_pairs
from funnelcast.operators.model_rows import unpivot_features, filter_by_models
from funnelcast.operators.mutual_information import compute_mutual_information
from funnelcast.operators.profiles import profile_partitions
from funnelcast.plans.run import Run
from funnelcast.runtime import checkpoint, run_concurrently, create_local_df
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources import files
from funnelcast.sources.tables import write_table

_FEATURE_KEYS = ["model_name", "feature"]
_REPORTED_PERCENTS = (5, 25, 50, 75, 95, 99)


def feature_health_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each model's features for sparsity, missing values, cardinality and too few wins, without dropping any.

    Writes ``reports/feature_health`` and ``reports/redundant_pairs``.
    """
    run = Run(spark, data_dir, settings)
    counts, moments = profile_partitions(
        run.model_rows(run.fit_split), run.configured_features()
    )
    health = diagnostics.compute_feature_health(
        counts, run.configured_features(), settings.thresholds
    )
    pairs = find_redundant_pairs(moments, settings.thresholds)
    return run_concurrently(
        lambda: run.report(health, "feature_health", ["feature"], by=["model_name"]),
        lambda: run.report(pairs, "redundant_pairs", ["model_name", "rank"]),
    )[0]


def find_redundant_feature_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each model's highly correlated pairs of numeric features, strongest correlation first."""
    run = Run(spark, data_dir, settings)
    return find_redundant_pairs(
        compute_pair_moments(run.model_rows(run.fit_split), run.configured_features()),
        settings.thresholds,
    )


def select_model_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop the constant columns from each model's configured features. Writes ``features/<model>.json``."""
    run = Run(spark, data_dir, settings)
    selected = publish_feature_lists(run)
    records = [
        {
            "model_name": model,
            "feature": name,
            "selected": name in selected[model],
            "position": (
                selected[model].index(name) + 1 if name in selected[model] else None
            ),
        }
        for model, names in run.configured_features().items()
        for name in names
    ]
    return create_local_df(
        spark,
        records,
        "model_name string, feature string, selected boolean, position int",
    )


def publish_feature_lists(run: Run) -> FeatureLists:
    """Select each model's features and save the lists for downstream jobs."""
    return _save_feature_lists(
        run,
        diagnostics.drop_constant_features(
            run.model_rows(run.fit_split), run.configured_features()
        ),
    )


def select_complementary_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_gain: float = 0.001,
) -> DataFrame:
    """Greedily select each model's features by conditional mutual information with the win label.

    A feature's ``gain`` is its minimum mutual information, in nats, conditioned on any one earlier feature. Those that
    reach ``min_gain`` are written in rank order to ``features/<model>.json``, which training reads under ``--reuse``.
    """
    run = Run(spark, data_dir, settings)
    ranking = rank_complementary_features(
        run.model_rows(run.fit_split), run.configured_features()
    )
    records = [record | {"selected": record["gain"] >= min_gain} for record in ranking]
    selected = [
        (record["model_name"], record["feature"])
        for record in records
        if record["selected"]
    ]
    _save_feature_lists(
        run,
        {
            model: tuple(name for model_name, name in selected if model_name == model)
            for model in settings.models
        },
    )
    schema = "model_name string, feature string, rank int, mutual_info double, gain double, selected boolean"
    return create_local_df(spark, records, schema)


def rank_features_mutual_info(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each model's features by mutual information with the win label. Writes ``reports/mutual_information``."""
    run = Run(spark, data_dir, settings)
    ranking = compute_mutual_information(run.model_rows(run.fit_split), run.features())
    return run.report(ranking, "mutual_information", ["rank"], by=["model_name"])


def encode_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit vocabularies on training deals, save them to ``vocabularies``, and encode open deals with the saved copy."""
    run = Run(spark, data_dir, settings)
    features = run.features()

    def fit_and_save_vocabulary() -> DataFrame:
        fitted = encoding.vocabulary_table(run.model_rows(run.fit_split), features)
        return write_table(fitted, run.path("vocabularies"))

    vocabulary, deals = run_concurrently(
        fit_and_save_vocabulary, lambda: _get_deals_to_score(run)
    )
    return encoding.encode(deals, vocabulary, features, ["opportunity_id"])


def impute_and_scale(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute and standardise the numeric features of the eval rows using statistics from the training rows."""
    run = Run(spark, data_dir, settings)
    rows = run.model_rows(run.fit_split, "eval")
    features = run.features()
    scales = checkpoint(encoding.fit_scales(rows.filter("split <> 'eval'"), features))
    return encoding.standardize(
        rows.filter("split = 'eval'"),
        scales,
        features,
        ["opportunity_id", "snapshot_age_days"],
    )


def curated_feature_bins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the win rate for each business-defined feature bin, including the bins for prior account wins."""
    run = Run(spark, data_dir, settings)
    curated_features = {
        model: tuple(
            name
            for name in CURATED_RANGES
            if name in (*names, "prior_account_win_count")
        )
        for model, names in run.features().items()
    }
    values = unpivot_features(
        run.model_rows(run.fit_split), curated_features, ["sample_weight", "label_won"]
    )
    weighted = values.selectExpr(
        "*", "1 AS n", "sample_weight * label_won AS won_weight"
    )
    bins = aggregate_curated_bins(
        weighted, _FEATURE_KEYS, ["n", "sample_weight", "won_weight"]
    )
    return bins.selectExpr(
        *_FEATURE_KEYS,
        "bin",
        "bin_label",
        "n",
        "won_weight / sample_weight AS win_rate",
    )


def auto_feature_bins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive bins for numeric features without curated ranges, including flags and zero-inflated counts."""
    run = Run(spark, data_dir, settings)
    rows = run.model_rows(run.fit_split)
    uncurated_features = {
        model: tuple(name for name in names if name not in CURATED_RANGES)
        for model, names in get_numeric_features(rows, run.features()).items()
    }
    values = unpivot_features(rows, uncurated_features)
    counts = values.groupBy(*_FEATURE_KEYS, "value", "category").agg(
        *aliased_columns(n="count(*)")
    )
    return aggregate_feature_bins(counts, _FEATURE_KEYS).select(
        *_FEATURE_KEYS, "bin", "n", "min_value", "max_value"
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the quartiles and tail percentiles of every numeric feature in one pass."""
    run = Run(spark, data_dir, settings)
    return diagnostics.estimate_feature_quantiles(
        run.model_rows(run.fit_split), run.features(), _REPORTED_PERCENTS
    )


def train_serve_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure feature drift between the training data and the open deals to be scored."""
    run = Run(spark, data_dir, settings)
    training, serving = run_concurrently(
        lambda: run.model_rows(run.fit_split), lambda: _get_deals_to_score(run)
    )
    return diagnostics.compute_feature_drift(training, serving, run.features())


def _save_feature_lists(run: Run, selected: FeatureLists) -> FeatureLists:
    for model, names in selected.items():
        files.write_json(run.spark, run.path("features", f"{model}.json"), names)
    return selected


def _get_deals_to_score(run: Run) -> DataFrame:
    return filter_by_models(
        run.open_deals().filter("NOT is_gated"), run.settings.models
    )
