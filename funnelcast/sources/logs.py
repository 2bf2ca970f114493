"""Incremental tables with idempotent writes, keyed by batch ID.

Each batch is a Parquet directory and is committed only once Spark writes its ``_SUCCESS`` marker. A table
supports only one writer at a time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from funnelcast.errors import MissingInputError, SettingsError
from funnelcast.functions.sql import aliased_columns
from funnelcast.sources import files


def require_safe_folder_name(name: str) -> str:
    """Return ``name``, or raise ``SettingsError`` if it is not a safe directory name."""
    if not name.replace("-", "").replace("_", "").isalnum():
        raise SettingsError(f"{name!r} may hold only letters, digits, '-' and '_'")
    return name


@dataclass(frozen=True)
class AppendLog:
    """An append-only table: existing rows are never updated, merged or deleted."""

    spark: SparkSession
    folder: str

    def append(self, df: DataFrame, batch_id: str, rows_per_file: int = 0) -> bool:
        """Append ``df`` unless ``batch_id`` is already committed. Returns whether the batch was written."""
        batch_path = f"{self.folder}/batch={require_safe_folder_name(batch_id)}"
        if files.is_complete(self.spark, batch_path):
            return False
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(
            batch_path
        )
        return True

    def batches(self) -> list[str]:
        """Return the sorted IDs of the committed batches."""
        return [
            name.removeprefix("batch=")
            for name in files.list_complete_subfolders(self.spark, self.folder)
        ]

    def read(self, prefix: str = "") -> DataFrame:
        """Read all committed batches whose ID starts with ``prefix``."""
        batch_paths = [
            f"{self.folder}/batch={batch_id}"
            for batch_id in self.batches()
            if batch_id.startswith(prefix)
        ]
        if not batch_paths:
            raise MissingInputError(f"nothing has been logged at {self.folder}")
        return self.spark.read.parquet(*batch_paths)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with batch size rather than table size.

    ``merge`` maps each column to an aggregate function: ``sum``, ``min`` or ``max``. These are order-independent,
    so a late batch never overwrites a newer one. An upsert writes the batch as a delta aggregated by key, and ``read``
    merges the deltas with the latest full snapshot. Every ``rewrite_every`` batches, the table is compacted into a new
    snapshot to keep reads fast. Directories older than that snapshot are only used to track applied batches.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    merge: Mapping[str, str]
    rewrite_every: int = 16

    def batches(self) -> list[str]:
        """Return the batch IDs in the order they were applied."""
        return [
            version.split(".")[2]
            for version in files.list_complete_subfolders(self.spark, self.folder)
        ]

    def upsert(self, df: DataFrame, batch_id: str) -> bool:
        """Update existing keys and insert new ones. Returns False if the batch was already applied."""
        if require_safe_folder_name(batch_id) in self.batches():
            return False
        current_paths = self._current()
        df = df.select(*self.key, *self.merge)
        should_compact = len(current_paths) >= self.rewrite_every
        if should_compact:
            df = df.unionByName(df.sparkSession.read.parquet(*current_paths))
        sequence_number = len(files.children(self.spark, self.folder))
        kind = "full" if should_compact or not current_paths else "changes"
        self._combine(df).write.parquet(
            f"{self.folder}/{sequence_number:09d}.{kind}.{batch_id}"
        )
        return True

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        current_paths = self._current()
        if not current_paths:
            raise MissingInputError(f"no batch has been applied at {self.folder}")
        df = self.spark.read.parquet(*current_paths)
        return df if len(current_paths) == 1 else self._combine(df)

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *aliased_columns(
                **{name: f"{agg_func}({name})" for name, agg_func in self.merge.items()}
            )
        )

    def _current(self) -> list[str]:
        """Return the paths of the latest full snapshot and all subsequent deltas."""
        versions = files.list_complete_subfolders(self.spark, self.folder)
        snapshot_index = max(
            (index for index, version in enumerate(versions) if ".full." in version),
            default=0,
        )
        return [f"{self.folder}/{version}" for version in versions[snapshot_index:]]
