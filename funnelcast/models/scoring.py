"""Apply model bundles to batch or streaming DataFrames, handling all models in a single pass.

No shuffle is needed unless a bundle's target encoding or calibration table is too large for Spark to broadcast.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from funnelcast.columns import column_of
from funnelcast.errors import MissingInputError
from funnelcast.functions.numeric import clipped_logit, double, sigmoid
from funnelcast.functions.sql import case_by_model
from funnelcast.models.bundle import (
    ModelBundle,
    ModelBundles,
    Isotonic,
    SigmoidCalibrator,
)
from funnelcast.models.forest import Forest
from funnelcast.models.isotonic import with_curve_value
from funnelcast.models.rates import with_target_encodings
from funnelcast.operators.model_rows import filter_by_model
from funnelcast.runtime import Batches, map_batches, once_per_worker, union_all
from funnelcast.sources.schemas import require_features

Models = dict[str, tuple[ModelBundle, Forest]]

_OUTPUT_TYPES = {
    "margin": DoubleType(),
    "base_value": DoubleType(),
    "attributions": ArrayType(DoubleType()),
    "feature_values": ArrayType(DoubleType()),
}


def score(rows: DataFrame, bundles: ModelBundles, keep: Sequence[str]) -> DataFrame:
    """Score each row with the bundle for its ``model_name``.

    Returns ``model_name``, the columns in ``keep``, ``raw_score``, ``win_probability`` and ``model_trained_at``.
    """
    return with_scores(_apply_trees(rows, bundles, keep, ["margin"]), bundles).drop(
        "margin"
    )


def score_routed_rows(rows: DataFrame, bundles: ModelBundles) -> DataFrame:
    """Score a wide DataFrame, preserving all rows and columns. Rows with a null ``model_name`` get null scores.

    Only the model name and features are serialized to Python workers, and only the margins are returned.
    """
    (rows, feature_columns), get_models = _with_features(
        rows, bundles
    ), _broadcast_models(rows, bundles)
    input_columns = ["model_name", *feature_columns]

    def predict_margins(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), input_columns)
        margins = np.full(len(batch), np.nan)
        for bundle, forest, mask in _iter_model_masks(batch, get_models()):
            margins[mask] = forest.apply(
                build_input_matrix(batch.filter(mask), bundle), explain=False
            )[0]
        return pa.array(margins, from_pandas=True)

    margin = F.arrow_udf(predict_margins, "double")(*input_columns)
    return with_scores(rows.withColumn("margin", margin), bundles).drop("margin")


def explain(
    rows: DataFrame,
    bundles: ModelBundles,
    keep: Sequence[str],
    with_values: bool = False,
) -> DataFrame:
    """Decompose each row's ``margin`` into a ``base_value`` and ``attributions``, one per feature of its bundle.

    ``with_values`` adds the matching ``feature_values``, with categories encoded as vocabulary indices.
    """
    outputs = [
        "margin",
        "base_value",
        "attributions",
        *(["feature_values"] if with_values else []),
    ]
    return _apply_trees(rows, bundles, keep, outputs)


def model_by_model(
    apply: Callable[..., DataFrame],
    rows: DataFrame,
    bundles: ModelBundles,
    *args,
    **options,
) -> DataFrame:
    """Run ``score`` or ``explain`` on materialized rows once per model, sending only that model's features to Python.

    Rows whose model has no bundle are dropped.
    """
    result_dfs = [
        apply(filter_by_model(rows, name), {name: bundle}, *args, **options)
        for name, bundle in bundles.items()
    ]
    return (
        union_all(*result_dfs)
        if result_dfs
        else apply(rows.limit(0), bundles, *args, **options)
    )


def with_scores(rows: DataFrame, bundles: ModelBundles) -> DataFrame:
    """Derive ``raw_score`` and ``win_probability`` from ``margin``, and add ``model_trained_at``."""
    trained_at = case_by_model(
        {
            name: f"TIMESTAMP_NTZ '{bundle.trained_at}'"
            for name, bundle in bundles.items()
        }
    )
    scored_df = rows.selectExpr(
        "*",
        f"{sigmoid('margin')} AS raw_score",
        f"CAST({trained_at} AS TIMESTAMP_NTZ) AS model_trained_at",
    )
    return with_calibration(scored_df, bundles)


def with_calibration(scored_df: DataFrame, bundles: ModelBundles) -> DataFrame:
    """Set ``win_probability`` from ``raw_score``. Without a calibrator the two are equal."""
    curves = {
        name: bundle.calibrator
        for name, bundle in bundles.items()
        if isinstance(bundle.calibrator, Isotonic)
    }
    df = with_curve_value(scored_df, curves, "_on_curve") if curves else scored_df
    probability = case_by_model(
        {name: _calibration_sql(bundle.calibrator) for name, bundle in bundles.items()}
    )
    return df.withColumn("win_probability", F.expr(f"double({probability})")).drop(
        "_on_curve"
    )


def select_model_inputs(
    rows: DataFrame, bundles: ModelBundles, keep: Sequence[str]
) -> DataFrame:
    """Select the columns in ``keep``, followed by any other feature columns the bundles require."""
    rows, feature_columns = _with_features(rows, bundles)
    return rows.selectExpr(*dict.fromkeys([*keep, *feature_columns]))


def _with_features(
    rows: DataFrame, bundles: ModelBundles
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame with target encodings added, and the names of all feature columns."""
    rows = with_target_encodings(
        rows, {name: bundle.rates for name, bundle in bundles.items()}
    )
    features_by_model = {name: bundle.features for name, bundle in bundles.items()}
    return rows, require_features(rows, features_by_model, "the input of the models")


def _calibration_sql(calibrator: SigmoidCalibrator | Isotonic | None) -> str:
    if isinstance(calibrator, SigmoidCalibrator):
        return sigmoid(
            f"{double(calibrator.slope)} * {clipped_logit('raw_score')} + {double(calibrator.intercept)}"
        )
    return "raw_score" if calibrator is None else "_on_curve"


def _broadcast_models(rows: DataFrame, bundles: ModelBundles) -> Callable[[], Models]:
    return once_per_worker(
        rows.sparkSession,
        lambda: {name: (bundle, Forest(bundle)) for name, bundle in bundles.items()},
    )


def _apply_trees(
    rows: DataFrame, bundles: ModelBundles, keep: Sequence[str], outputs: list[str]
) -> DataFrame:
    keep = list(dict.fromkeys(["model_name", *keep]))
    inputs_df = select_model_inputs(rows, bundles, keep)
    get_models = _broadcast_models(rows, bundles)
    schema = StructType(
        [
            *inputs_df.schema[: len(keep)],
            *(StructField(name, _OUTPUT_TYPES[name]) for name in outputs),
        ]
    )
    return map_batches(
        inputs_df,
        lambda batches: _apply_to_batches(batches, get_models(), keep, outputs),
        schema,
    )


def _iter_model_masks(
    batch: pa.RecordBatch, models: Models
) -> Iterator[tuple[ModelBundle, Forest, np.ndarray]]:
    """Yield the bundle, forest and row mask for each model in the batch."""
    for name in pc.unique(batch["model_name"]).drop_null().to_pylist():
        if name not in models:
            raise MissingInputError(f"no bundle for the model {name!r}")
        yield *models[name], pc.equal(batch["model_name"], name).fill_null(
            False
        ).to_numpy(zero_copy_only=False)


def _apply_to_batches(
    batches: Batches, models: Models, keep: list[str], outputs: list[str]
) -> Batches:
    for batch in batches:
        if batch["model_name"].null_count:
            raise MissingInputError("some rows name no model")
        for bundle, forest, mask in _iter_model_masks(batch, models):
            model_batch = batch.filter(mask)
            inputs = build_input_matrix(model_batch, bundle)
            margins, attributions = forest.apply(
                inputs, explain="attributions" in outputs
            )
            columns = [*model_batch.select(keep).columns, pa.array(margins)]
            if "attributions" in outputs:
                columns += [
                    pa.array(np.full(len(model_batch), forest.base_value)),
                    _to_list_array(attributions),
                ]
            if "feature_values" in outputs:
                columns.append(_to_list_array(inputs))
            yield pa.record_batch(columns, names=[*keep, *outputs])


def build_input_matrix(rows: pa.RecordBatch, bundle: ModelBundle) -> np.ndarray:
    """Convert a batch to the ``(n_features, n_rows)`` matrix that ``Forest`` expects."""
    inputs = np.empty((len(bundle.features), len(rows)))
    for index, feature in enumerate(bundle.features):
        column = rows[column_of(feature)]
        if feature in bundle.categories:
            column = pc.index_in(
                column, pa.array(bundle.categories[feature], column.type)
            )
        inputs[index] = column.to_numpy(zero_copy_only=False)
    return inputs


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_features, n_rows = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_features
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.T.ravel(), from_pandas=True)
    )
