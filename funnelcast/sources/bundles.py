"""Parquet storage for model bundles: one row per model, readable by any engine, with no pickled code.

Each model is versioned by its own ``Releases``. A release stores the row in ``bundle``, with side tables for the parts
that grow with the training data: the isotonic ``curve`` and target encoding ``rates``. All are replaced together.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from funnelcast.errors import DataQualityError, MissingInputError
from funnelcast.functions.sql import quote_all
from funnelcast.models.bundle import (
    NODE_SCHEMA,
    ModelBundle,
    ModelBundles,
    Isotonic,
    Node,
    Rates,
    SigmoidCalibrator,
)
from funnelcast.runtime import map_concurrently, create_local_df
from funnelcast.sources.releases import Releases
from funnelcast.sources.schemas import require_columns

_REQUIRED_COLUMNS = {
    "model_name": "string",
    "trained_at": "timestamp_ntz",
    "n_train_rows": "bigint",
    "feature_columns": "array<string>",
    "categories": "array<struct<feature string, known array<string>>>",
    "calibration_slope": "double",
    "calibration_intercept": "double",
    "nodes": f"array<struct<{NODE_SCHEMA}>>",
}
_SIDE_TABLE_COLUMNS = {
    "calibration_page_starts": "array<double>",
    "rates": "array<struct<source string, prior double>>",
}
_DDL = ", ".join(
    f"{name} {data_type}"
    for name, data_type in (_REQUIRED_COLUMNS | _SIDE_TABLE_COLUMNS).items()
)
_ROLLBACK_ID_TEMPLATE = "undoing-{}"


class ModelChange(NamedTuple):
    """A model ``before`` and ``after`` release ``number``, and whether that release has been rolled back."""

    number: int
    before: ModelBundle
    after: ModelBundle
    is_undone: bool


def bundles_from_table(
    models_df: DataFrame, model_names: Sequence[str]
) -> ModelBundles:
    """Load the named bundles from a model table, skipping any that are missing."""
    require_columns(models_df.columns, _REQUIRED_COLUMNS, "the table of models")
    return _collect_bundles(
        models_df.selectExpr(*_REQUIRED_COLUMNS), dict.fromkeys(model_names, "")
    )


def load_bundles(
    spark: SparkSession, models_dir: str, model_names: Sequence[str]
) -> ModelBundles:
    """Load the latest complete release of each named bundle written by ``save_bundles``, skipping missing ones."""
    paths = {
        name: release.path
        for name in model_names
        if (release := Releases(spark, f"{models_dir}/{name}").current())
    }
    return _read_bundles(spark, paths) if paths else {}


def save_bundles(spark: SparkSession, bundles: ModelBundles, models_dir: str) -> None:
    """Save each bundle under its name, atomically replacing any previous release. Other models are unaffected."""
    map_concurrently(
        bundles,
        lambda name: Releases(spark, f"{models_dir}/{name}").publish(
            partial(_write_bundle, spark, bundles[name])
        ),
    )


def get_last_change(spark: SparkSession, models_dir: str, name: str) -> ModelChange:
    """Return the most recent replacement of a model, not counting rollbacks. Raises if there is none."""
    releases = Releases(spark, f"{models_dir}/{name}").kept()[-2:]
    if len(releases) < 2:
        raise MissingInputError(f"no earlier release of {name} found at {models_dir}")
    is_rolled_back = releases[1].name == _ROLLBACK_ID_TEMPLATE.format(
        releases[0].number
    )
    before, after = reversed(releases) if is_rolled_back else releases
    return ModelChange(
        after.number,
        *(
            _read_bundles(spark, {name: release.path})[name]
            for release in (before, after)
        ),
        is_rolled_back,
    )


def roll_back_change(spark: SparkSession, models_dir: str, change: ModelChange) -> None:
    """Republish the model from before ``change``, including its curve and rates. No-op if already rolled back."""
    releases = Releases(spark, f"{models_dir}/{change.before.name}")
    releases.publish(
        partial(_write_bundle, spark, change.before),
        _ROLLBACK_ID_TEMPLATE.format(change.number),
    )


def _write_bundle(spark: SparkSession, bundle: ModelBundle, path: str) -> None:
    create_local_df(spark, [_to_record(bundle)], _DDL).write.parquet(f"{path}/bundle")
    if isinstance(bundle.calibrator, Isotonic):
        spark.read.parquet(bundle.calibrator.path).write.parquet(f"{path}/curve")
    for index, rates in enumerate(bundle.rates):
        spark.read.parquet(rates.path).write.parquet(f"{path}/rates/{index}")


def _read_bundles(spark: SparkSession, paths: Mapping[str, str]) -> ModelBundles:
    return _collect_bundles(
        spark.read.schema(_DDL).parquet(*(f"{path}/bundle" for path in paths.values())),
        paths,
    )


def _collect_bundles(models_df: DataFrame, paths: Mapping[str, str]) -> ModelBundles:
    """Collect the bundles for the models in ``paths``, which maps each model name to its release directory."""
    records = (
        models_df.filter(f"model_name IN ({quote_all(paths)})")
        .limit(len(paths) + 1)
        .toArrow()
        .to_pylist()
    )
    records_by_name = {record["model_name"]: record for record in records}
    if len(records_by_name) < len(records):
        raise DataQualityError("found more than one row for a model")
    return {
        name: _from_record(records_by_name[name], path)
        for name, path in paths.items()
        if name in records_by_name
    }


def _from_record(record: dict[str, Any], path: str) -> ModelBundle:
    calibrator = None
    if record.get("calibration_page_starts") is not None:
        calibrator = Isotonic(tuple(record["calibration_page_starts"]), f"{path}/curve")
    elif record["calibration_slope"] is not None:
        calibrator = SigmoidCalibrator(
            record["calibration_slope"], record["calibration_intercept"]
        )
    return ModelBundle(
        name=record["model_name"],
        trained_at=record["trained_at"],
        n_train_rows=record["n_train_rows"],
        features=tuple(record["feature_columns"]),
        categories={
            entry["feature"]: tuple(entry["known"]) for entry in record["categories"]
        },
        nodes=tuple(Node(**node) for node in record["nodes"]),
        calibrator=calibrator,
        rates=tuple(
            Rates(**entry, path=f"{path}/rates/{index}")
            for index, entry in enumerate(record.get("rates", ()))
        ),
    )


def _to_record(bundle: ModelBundle) -> dict[str, Any]:
    calibration = vars(bundle.calibrator) if bundle.calibrator else {}
    return {
        "model_name": bundle.name,
        "trained_at": bundle.trained_at,
        "n_train_rows": bundle.n_train_rows,
        "feature_columns": bundle.features,
        "categories": [
            {"feature": feature, "known": vocabulary}
            for feature, vocabulary in bundle.categories.items()
        ],
        "nodes": [node._asdict() for node in bundle.nodes],
        "rates": [
            {"source": rates.source, "prior": rates.prior} for rates in bundle.rates
        ],
        **{
            f"calibration_{name}": value
            for name, value in calibration.items()
            if name != "path"
        },
    }
