"""Run context: the inputs and output locations of a single job invocation."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import cache
from itertools import count, product

from pyspark.sql import DataFrame, SparkSession

from funnelcast.columns import FeatureLists
from funnelcast.errors import DataQualityError, MissingInputError
from funnelcast.functions.sql import quote, quote_all
from funnelcast.models.bundle import ModelBundles
from funnelcast.operators.cleaning import prepare_closed_deals, prepare_open_deals
from funnelcast.operators.model_rows import model_rows, filter_by_models
from funnelcast.operators.ordering import sort_checkpointed
from funnelcast.operators.splitting import with_period
from funnelcast.operators.validation import (
    find_duplicate_ids,
    filter_valid_rows,
    with_rejection_reason,
)
from funnelcast.runtime import (
    checkpoint,
    run_concurrently,
    map_concurrently,
    get_checkpoint_dir,
    stored,
)
from funnelcast.settings import Settings
from funnelcast.sources import files
from funnelcast.sources.bundles import bundles_from_table, load_bundles
from funnelcast.sources.logs import AppendLog, require_safe_folder_name
from funnelcast.sources.releases import Releases
from funnelcast.sources.reports import Report
from funnelcast.sources.schemas import (
    EXPORTS,
    TABLES,
    Schema,
    conform,
    require_columns,
    with_id_type,
)
from funnelcast.sources.store import STORE_TABLES, get_current_store, open_table
from funnelcast.sources.tables import (
    stage_csv_as_parquet,
    open_source,
    partition_path,
    read_source,
    read_table,
    repartition_small_input,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)


def dataset_releases(spark: SparkSession, output_dir: str) -> Releases:
    """Return the model dataset releases. Each is a single table, partitioned by model and split."""
    return Releases(spark, f"{output_dir}/datasets", "the model datasets")


def extract_releases(spark: SparkSession, output_dir: str, kind: str) -> Releases:
    """Return the 'closed' or 'open' extract releases. Each contains ``deals`` and the same rows as CSV."""
    return Releases(spark, f"{output_dir}/extracts/{kind}", f"the {kind} extract")


class Run:
    """Resolves a job's inputs from the source tables or, per ``settings.reuse``, from the output of earlier jobs.

    ``exports``, if given, overrides the ``deal_exports`` table.

    Attributes:
        fit_split: The split used for diagnostics and explanations: the train split when prepared datasets
            are reused, otherwise the whole pool.
        held_out_split: The split used for evaluation and calibration: the test split when prepared datasets
            are reused, otherwise the pool, which is unseen by externally trained models.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        exports: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.settings = settings
        self.id = require_safe_folder_name(
            settings.run_id or f"{settings.today}-{uuid.uuid4().hex[:12]}"
        )
        self.fit_split, self.held_out_split = (
            ("train", "test") if self.reuses("datasets") else ("pool", "pool")
        )
        self._own_folder = f"funnelcast/run-{uuid.uuid4().hex}"
        self._given_exports = exports
        self._exports: dict[str, DataFrame] = {}
        self._screened: dict[str, tuple[DataFrame, DataFrame]] = {}
        self._quarantined: set[str] = set()
        # Cache these lookups so that a run never mixes tables from different versions.
        self._store = cache(lambda: get_current_store(spark, settings.store_dir))
        self._extract = cache(
            lambda kind: extract_releases(spark, self.path(), kind).get()
        )

    def reuses(self, name: str) -> bool:
        """Return whether the named input should be read from the output directory."""
        return name in self.settings.reuse

    def path(self, *parts: str) -> str:
        """Build a path under the output directory."""
        output_dir = (
            self.settings.output_dir
            or f"{get_checkpoint_dir(self.spark)}/{self._own_folder}"
        )
        return "/".join([str(output_dir).rstrip("/"), *parts])

    @property
    def prediction_log(self) -> AppendLog:
        """The append-only log shared by all scoring runs in this output directory."""
        return AppendLog(self.spark, self.path("prediction_log"))

    def table(self, name: str) -> DataFrame:
        """Read an input table and enforce its declared schema."""
        if name == "prediction_log" and self.reuses("log"):
            return self.prediction_log.read()
        if name in STORE_TABLES and self.settings.store_dir:
            schema = with_id_type(TABLES[name], self.settings.id_type)
            return conform(open_table(self.spark, self._store(), name), schema, name)
        return read_source(self.spark, self.data_dir, name, self.settings)

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several input tables, validating their schemas concurrently."""
        if self.settings.store_dir and STORE_TABLES.keys() & set(names):
            self._store()
        return list(map_concurrently(names, self.table).values())

    def export_schema(self, kind: str) -> Schema:
        """Return the 'closed' or 'open' export schema, including any custom feature columns."""
        return self.settings.own_columns | with_id_type(
            EXPORTS[kind], self.settings.id_type
        )

    def export(self, kind: str) -> DataFrame:
        """Return the raw export, before row validation."""
        if kind not in self._exports:
            self._exports[kind] = self._read_export(kind, self.export_schema(kind))
        return self._exports[kind]

    def valid_export(self, kind: str) -> DataFrame:
        """Return the valid rows of an export. In strict mode, raise if any row is invalid."""
        if self.settings.strict:
            self.quarantine(kind)
        export, duplicate_ids = self._screen(kind)
        return self._spread(filter_valid_rows(export, kind, duplicate_ids), kind)

    def checked_export(self, kind: str) -> DataFrame:
        """Return all rows of an export with a ``rejection_reason``, which is null for valid rows."""
        export, duplicate_ids = self._screen(kind)
        return self._spread(with_rejection_reason(export, kind, duplicate_ids), kind)

    def quarantine(self, kind: str) -> None:
        """Quarantine an export's invalid rows via ``set_aside``, at most once per run."""
        if kind not in self._quarantined:
            export, duplicate_ids = self._screen(kind)
            self.set_aside(
                kind,
                with_rejection_reason(export, kind, duplicate_ids).filter(
                    "rejection_reason IS NOT NULL"
                ),
            )
            self._quarantined.add(kind)

    def set_aside(
        self, kind: str, rejected: DataFrame, n_rows: int | None = None
    ) -> None:
        """Write rejected rows and their reasons to quarantine. If there are any, warn, or raise in strict mode."""
        quarantine_dir = self.path("quarantine", f"{kind}_export")
        quarantined = write_table(rejected, quarantine_dir)
        if n_rows := quarantined.count() if n_rows is None else n_rows:
            message = (
                f"{n_rows} rows of the {kind} export are invalid; see {quarantine_dir}"
            )
            if self.settings.strict:
                raise DataQualityError(message)
            log.warning(message)

    def closed_deals(self, *periods: str) -> DataFrame:
        """Return the valid, cleaned closed deals in the given periods (default: all), with a ``period`` column."""
        deals = with_period(self.valid_export("closed"), self.settings.windows, periods)
        return prepare_closed_deals(deals, self.settings.own_columns)

    def open_deals(self) -> DataFrame:
        """Return the valid open deals after cleaning, gating and routing."""
        return prepare_open_deals(
            self.valid_export("open"),
            self.settings.snapshots,
            self.settings.own_columns,
        )

    def model_rows(self, *splits: str) -> DataFrame:
        """Return model rows for the given splits (default: all). Without prepared datasets, ``split`` is the period."""
        models = self.settings.models
        if not self.reuses("datasets"):
            deals = self.closed_deals(*splits).selectExpr("*", "period AS split")
            return model_rows(deals, self.settings.snapshots, models)
        return filter_by_models(self.datasets(*splits), models)

    def datasets(self, *splits: str) -> DataFrame:
        """Read the latest prepared datasets of both models for the given splits (default: all)."""
        release_dir = dataset_releases(self.spark, self.path()).get().path
        for model, split in product(self.settings.models, splits):
            partition_dir = partition_path(
                release_dir, {"model_name": model, "split": split}
            )
            files.require_path(
                self.spark, partition_dir, f"the {split} dataset of {model}"
            )
        df = read_table(self.spark, release_dir, "the model datasets")
        return df.filter(f"split IN ({quote_all(splits)})") if splits else df

    def configured_features(self) -> FeatureLists:
        """Return the candidate features configured for each model."""
        return {
            model: self.settings.features.of(model) for model in self.settings.models
        }

    def features(self) -> FeatureLists:
        """Return each model's selected features if they are reused, otherwise its configured features."""
        if not self.reuses("features"):
            return self.configured_features()
        return {
            model: tuple(
                files.read_json(
                    self.spark,
                    self.path("features", f"{model}.json"),
                    f"{model}'s feature list",
                )
            )
            for model in self.settings.models
        }

    def available_bundles(self, models: Sequence[str]) -> ModelBundles:
        """Load the bundles for ``models``, skipping any that do not exist."""
        if self.reuses("models"):
            return load_bundles(self.spark, self.path("models"), models)
        # CSV cannot represent the bundles' nested schema, so fall back to Parquet.
        bundle_settings = replace(
            self.settings,
            source_format=self.settings.source_format.replace("csv", "parquet"),
        )
        return bundles_from_table(
            open_source(self.spark, self.data_dir, "saved_models", bundle_settings),
            models,
        )

    def bundles(self) -> ModelBundles:
        """Load the bundles for the configured models. Raises ``MissingInputError`` if any is missing."""
        available = self.available_bundles(self.settings.models)
        if missing := [
            model for model in self.settings.models if model not in available
        ]:
            raise MissingInputError(f"no saved bundle for {', '.join(missing)}")
        return available

    def bundles_and_rows(self, *splits: str) -> tuple[ModelBundles, DataFrame]:
        """Load ``bundles`` and ``model_rows`` concurrently."""
        bundles, df = run_concurrently(self.bundles, lambda: self.model_rows(*splits))
        return bundles, df

    def report(
        self,
        df: DataFrame,
        name: str,
        order_by: Sequence[str],
        by: Sequence[str] = (),
        decimals: Mapping[str, int] | None = None,
        requested_partitions: Mapping[str, Sequence[str]] | None = None,
    ) -> DataFrame:
        """Publish ``df`` as a CSV release under ``reports``, partitioned by ``by`` and sorted by ``order_by``.

        ``requested_partitions`` maps the leading columns of ``by`` to the values to overwrite (default: the job's
        models). Their existing reports are removed even if there are no new rows. ``df`` is computed once and
        returned at full precision; rounding to ``decimals`` applies only to the files.
        """
        df = checkpoint(df)
        decimal_casts = {
            column: f"CAST({column} AS DECIMAL(24, {scale})) AS {column}"
            for column, scale in (decimals or {}).items()
        }
        formatted = sort_checkpointed(df, [*by, *order_by]).selectExpr(
            *(decimal_casts.get(column, column) for column in df.columns)
        )
        self.published_report(name).publish(
            formatted, by, requested_partitions or {"model_name": self.settings.models}
        )
        return df

    def published_report(self, name: str) -> Report:
        """Return a handle to the named report's releases in the output directory."""
        return Report(self.spark, self.path("reports", name))

    def _read_export(self, kind: str, schema: Schema) -> DataFrame:
        schema_with_kind = schema | {"export_kind": "string"}
        if self._given_exports is not None:
            exports = conform(self._given_exports, schema_with_kind, "the exports")
        elif self.reuses("extracts"):
            extract = read_table(
                self.spark, self._scanned_path(kind), f"the {kind} extract"
            )
            require_columns(extract.columns, schema, f"the {kind} extract")
            return extract
        elif self.settings.exports_dir:
            return stage_csv_as_parquet(
                self.spark, f"{self.settings.exports_dir}/{kind}.csv", schema
            )
        else:
            exports = read_source(
                self.spark,
                self.data_dir,
                "deal_exports",
                self.settings,
                schema_with_kind,
            )
        return exports.filter(f"export_kind = {quote(kind)}").drop("export_kind")

    def _spread(self, df: DataFrame, kind: str) -> DataFrame:
        path = self._scanned_path(kind)
        return repartition_small_input(df, path, "opportunity_id") if path else df

    def _scanned_path(self, kind: str) -> str | None:
        """Return the export's path if its files are scanned in place, otherwise ``None``."""
        if self._given_exports is not None:
            return None
        if self.reuses("extracts"):
            return f"{self._extract(kind).path}/deals"
        if self.settings.exports_dir or self.settings.source_format in (
            "csv",
            "catalog",
        ):
            return None
        return table_path(self.data_dir, "deal_exports", self.settings)

    def _screen(self, kind: str) -> tuple[DataFrame, DataFrame]:
        """Return an export and its duplicate IDs.

        The IDs are materialised so that Spark has size statistics. A small set is broadcast, which avoids
        shuffling the wide rows; for a large set, Spark shuffles both sides and splits skewed partitions.
        """
        if kind not in self._screened:
            export = self.export(kind)
            self._screened[kind] = export, stored(find_duplicate_ids(export))
        return self._screened[kind]


class ResumableRun(Run):
    """A run made of named steps, each of which writes a completion marker to the output directory.

    Restarting a job with the same settings resumes a run that did not reach ``finish`` under the same run ID,
    so completed steps are skipped and nothing is logged twice. Otherwise a new run starts.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings, job_name: str
    ) -> None:
        super().__init__(spark, data_dir, settings)
        if not settings.run_id:
            fingerprint = hashlib.sha256(
                repr((self.data_dir, settings)).encode()
            ).hexdigest()[:8]
            candidate_ids = (
                f"{job_name}-{settings.today}-{fingerprint}-{number}"
                for number in count(1)
            )
            self.id = next(
                run_id
                for run_id in candidate_ids
                if not files.exists(spark, self.path("runs", run_id, "finished.json"))
            )

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless the step is already complete. It must be idempotent, as it may rerun after a failure."""
        marker_path = self.path("runs", self.id, f"{name}.json")
        if files.exists(self.spark, marker_path):
            log.info("run %s has already done the step %s", self.id, name)
            return
        action()
        files.write_json(self.spark, marker_path, {"run": self.id, "step": name})

    def steps(self, **actions: Callable[[], object]) -> None:
        """Run independent steps concurrently."""
        map_concurrently(actions, lambda name: self.step(name, actions[name]))

    def finish(self) -> None:
        """Mark the run as finished so that the next invocation starts a new one."""
        files.write_json(
            self.spark, self.path("runs", self.id, "finished.json"), {"run": self.id}
        )
