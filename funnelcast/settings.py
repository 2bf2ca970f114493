"""Job settings, their defaults, and a TOML config loader."""

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from typing import Any, TypeVar

from funnelcast.columns import (
    DAY_ONE_FEATURES,
    KNOWN_COLUMNS,
    METADATA_COLUMNS,
    MODELS,
    PROSPECT_PLUS_EXTRA_FEATURES,
    SUSPECT_EXTRA_FEATURES,
    STRING_COLUMNS,
    get_all_features,
    rate_feature,
)
from funnelcast.errors import SettingsError

CALIBRATION_METHODS = ("sigmoid", "isotonic", "none")
SOURCE_FORMATS = ("parquet", "orc", "csv", "catalog")
REUSABLE_OUTPUTS = ("extracts", "datasets", "features", "models", "scores", "log")

# Scoring packs the splits on the path to a leaf into one byte.
MAX_DEPTH = 8

Section = TypeVar("Section")


def require_choice(label: str, value: str, choices: Iterable[str]) -> None:
    """Raise ``SettingsError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise SettingsError(
            f"unknown {label} {value!r}; choose from {', '.join(choices)}"
        )


@dataclass(frozen=True)
class CrmRules:
    """Company-specific CRM field values and rules for handling edge cases."""

    won_stage: str = "Closed Won / Implemented"
    lost_stage: str = "Closed Lost."
    auto_closed_reason: str = "AUTO-CLOSED: PAST DUE"
    remote_owner: str = "REMOTE GEO"
    dead_queue_owner: str = "DEAD QUEUE"
    prospect_desk_owner: str = "PROSPECT DESK"
    completed_task_pattern: str = "%COMPLETED%"
    attended_status: str = "Attended"
    active_contact_status: str = "Active"
    excluded_initiative: str = "Dormant Regions"
    keep_losses_without_initiative: bool = False
    unfinished_visits_end_today: bool = False


@dataclass(frozen=True)
class Windows:
    """Inclusive close-date ranges for the training pool and the evaluation set."""

    train_cutoff: date = date(2026, 7, 31)
    eval_start: date = date(2026, 8, 1)
    eval_end: date = date(2026, 10, 31)

    def __post_init__(self) -> None:
        if not self.train_cutoff < self.eval_start <= self.eval_end:
            raise SettingsError(
                "the windows must satisfy train_cutoff < eval_start <= eval_end"
            )


@dataclass(frozen=True)
class Snapshots:
    """The deal ages at which snapshots are taken for the early-stage model."""

    interval_days: int = 30
    max_age_days: int = 365

    def __post_init__(self) -> None:
        if self.interval_days < 1 or self.max_age_days < 0:
            raise SettingsError(
                "snapshots need a positive interval and a maximum age of at least 0"
            )


@dataclass(frozen=True)
class Split:
    """Train/test split settings for the training pool."""

    test_fraction: float = 0.2
    seed: int = 42
    min_stratum: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.test_fraction < 1:
            raise SettingsError("test_fraction must lie between 0 and 1")


@dataclass(frozen=True)
class Features:
    """Feature selection settings. Each model uses the ``shared`` features plus its extras, minus its exclusions.

    Any export column can be a feature. Custom columns are read as numeric unless they are listed in
    ``categories``. ``metadata`` extends the set of columns that must never be used as features.
    """

    shared: tuple[str, ...] = DAY_ONE_FEATURES
    suspect_extras: tuple[str, ...] = SUSPECT_EXTRA_FEATURES
    suspect_exclusions: tuple[str, ...] = ()
    prospect_plus_extras: tuple[str, ...] = PROSPECT_PLUS_EXTRA_FEATURES
    prospect_plus_exclusions: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    metadata: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if leaked_cols := sorted(
            METADATA_COLUMNS.union(self.metadata).intersection(self.in_use)
        ):
            raise SettingsError(
                f"metadata must not be used as features: {', '.join(leaked_cols)}"
            )
        if non_string_cols := sorted(
            KNOWN_COLUMNS.difference(STRING_COLUMNS).intersection(self.categories)
        ):
            raise SettingsError(
                f"these columns cannot be categories: {', '.join(non_string_cols)}"
            )

    def of(self, model: str) -> tuple[str, ...]:
        """Return the ordered feature names for ``model``."""
        candidates = dict.fromkeys([*self.shared, *getattr(self, f"{model}_extras")])
        return tuple(
            name
            for name in candidates
            if name not in getattr(self, f"{model}_exclusions")
        )

    @property
    def in_use(self) -> list[str]:
        """The features used by at least one model."""
        return get_all_features({model: self.of(model) for model in MODELS})

    @property
    def own_categories(self) -> list[str]:
        """The custom categorical features in use, excluding built-in string columns."""
        return [
            name
            for name in self.in_use
            if name in self.categories and name not in STRING_COLUMNS
        ]


@dataclass(frozen=True)
class TargetEncoding:
    """Target encoding for high-cardinality columns. All models use each value's win rate in place of the raw value.

    Rates are smoothed towards the overall win rate, with ``smoothing`` as the pseudo-count. Training deals are
    split into ``folds`` and encoded with out-of-fold rates.
    """

    columns: tuple[str, ...] = ()
    folds: int = 5
    smoothing: float = 10.0

    def __post_init__(self) -> None:
        if self.folds < 2 or self.smoothing <= 0:
            raise SettingsError(
                "target encoding needs at least two folds and a positive smoothing"
            )
        if leaked_cols := sorted(
            METADATA_COLUMNS.intersection(self.columns) - {"account_id", "initiative"}
        ):
            raise SettingsError(
                f"these columns cannot be encoded: {', '.join(leaked_cols)}"
            )

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the target-encoded features."""
        return tuple(map(rate_feature, self.columns))


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for a gradient-boosted tree model."""

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    seed: int = 42
    min_leaf_rows: int = 20

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.depth <= MAX_DEPTH:
            raise SettingsError(
                f"boosting needs at least one tree and a depth from 1 to {MAX_DEPTH}"
            )


@dataclass(frozen=True)
class Thresholds:
    """Thresholds and top-N limits for reports."""

    win_probability: float = 0.5
    min_segment: int = 30
    min_bin: int = 15
    features_with_bins: int = 5
    reasons_per_deal: int = 5
    priority_deals: int = 25
    extreme_segments: int = 15
    sparse_share: float = 0.98
    missing_share: float = 0.5
    redundant_correlation: float = 0.9
    redundant_pairs_listed: int = 30


@dataclass(frozen=True)
class Settings:
    """All job configuration except the input data directory.

    Attributes:
        today: The run date, configurable to allow backfills. The CLI uses the system date.
        output_dir: Directory where results are published. If unset, each call gets a new directory under
            ``spark.checkpoint.dir``.
        reuse: Outputs of earlier jobs to read from ``output_dir`` instead of using the source
            tables: any of ``REUSABLE_OUTPUTS``.
        exports_dir: Directory containing the CSV exports ``closed.csv`` and ``open.csv``, read instead
            of the ``deal_exports`` table.
        store_dir: Directory of a CRM store, read instead of the four corresponding source tables.
        source_format: Format of the source tables. With ``catalog``, the data directory is a database name.
        id_type: ``bigint`` or ``string``.
        models: The models to train, evaluate or explain.
        strict: Fail on an invalid export row instead of quarantining it.
        run_id: Identifies the run in the logs. Rerunning with the same ID does not duplicate log entries.
        boosting: Hyperparameters for production models.
        trial_boosting: Hyperparameters for the temporary models used in backtests and experiments.
        stream_batches: Number of micro-batches that a streaming job splits the available files into.
        state_partitions: Number of streaming state partitions, fixed when the stream first starts. Defaults to
            the session's shuffle partition count.
    """

    today: date = date(2026, 11, 16)
    output_dir: str | None = None
    reuse: tuple[str, ...] = ()
    exports_dir: str | None = None
    store_dir: str | None = None
    source_format: str = "parquet"
    id_type: str = "bigint"
    models: tuple[str, ...] = MODELS
    strict: bool = False
    run_id: str | None = None
    calibration: str = "sigmoid"
    baseline_iterations: int = 1000
    stream_batches: int = 3
    state_partitions: int | None = None
    crm: CrmRules = CrmRules()
    windows: Windows = Windows()
    snapshots: Snapshots = Snapshots()
    split: Split = Split()
    features: Features = Features()
    encoding: TargetEncoding = TargetEncoding()
    boosting: Boosting = Boosting()
    trial_boosting: Boosting = Boosting(trees=20, learning_rate=0.25)
    thresholds: Thresholds = Thresholds()

    def __post_init__(self) -> None:
        require_choice("calibration", self.calibration, CALIBRATION_METHODS)
        require_choice("source format", self.source_format, SOURCE_FORMATS)
        require_choice("id type", self.id_type, ("bigint", "string"))
        for model in self.models:
            require_choice("model", model, MODELS)
        for output in self.reuse:
            require_choice("input to reuse", output, REUSABLE_OUTPUTS)
        if not self.models:
            raise SettingsError("name at least one model")
        if self.reuse and not self.output_dir:
            raise SettingsError("reuse needs the output_dir that earlier jobs wrote to")
        if len(set(self.encoding.features) - set(self.features.in_use)) < len(
            self.encoding.columns
        ):
            raise SettingsError(
                f"the rates {', '.join(self.encoding.features)} need names that no other feature has"
            )

    @property
    def own_columns(self) -> dict[str, str]:
        """The data type of each custom export column used by the models."""
        numeric_types = {
            name: "double" for name in self.features.in_use if name not in KNOWN_COLUMNS
        }
        encoded_cols = [
            name for name in self.encoding.columns if name not in KNOWN_COLUMNS
        ]
        return (
            dict.fromkeys(encoded_cols, "string")
            | numeric_types
            | dict.fromkeys(self.features.own_categories, "string")
        )


DEFAULTS = Settings()


def override(section: Section, overrides: Mapping[str, Any]) -> Section:
    """Return a copy of a settings object with ``overrides`` applied, recursing into nested sections."""
    field_names = [field.name for field in fields(section)]
    changes = {}
    for name, value in overrides.items():
        require_choice("setting", name, field_names)
        current = getattr(section, name)
        if is_dataclass(current):
            changes[name] = override(current, value)
        elif isinstance(current, date) and isinstance(value, str):
            changes[name] = date.fromisoformat(value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(section, **changes)


def load_settings(path: str, defaults: Settings = DEFAULTS) -> Settings:
    """Load a TOML file and apply it over ``defaults``. Its table names must match the sections of ``Settings``."""
    try:
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read the settings in {path}: {error}") from error
    return override(defaults, overrides)
