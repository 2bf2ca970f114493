"""Read tables as file streams and run streaming queries until all available data is processed."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from funnelcast.errors import DataQualityError
from funnelcast.plans.run import Run
from funnelcast.settings import Settings
from funnelcast.sources import files
from funnelcast.sources.csv_files import READ_OPTIONS, typed_cells
from funnelcast.sources.logs import AppendLog
from funnelcast.sources.schemas import TABLES, Schema, conform, with_id_type
from funnelcast.sources.tables import read_source, table_path

# Takes a micro-batch and its name. Returns True if the batch is new, or False if it was already processed.
Sink = Callable[[DataFrame, str], bool]

# Split large backlogs into multiple batches to limit reprocessing after a failure.
_MAX_FILES_PER_BATCH = 5000

# These jobs accept arbitrarily late data, so state has no watermark and must be stored on disk instead of the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# RocksDB preallocates 4 MB of disk even for an empty store, and a stream-stream join has four stores per partition.
NO_PREALLOCATION_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STRICT_DISTRIBUTION_CONF = "spark.sql.streaming.statefulOperator.useStrictDistribution"

_query_start_lock = threading.Lock()


class StreamRun(Run):
    """A run with streaming inputs. Checkpoints are stored in the output folder so the next run can resume from them.

    ``stream_conf`` holds Spark config overrides that apply only to this run's streaming queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        stream_conf: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, data_dir, settings)
        self._stream_conf = dict(stream_conf or {})

    def feed(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read a table as a streaming DataFrame with its declared schema.

        A folder is monitored for new files. A single file or catalog table is compared with previously ingested
        rows, and its new rows are staged as files in the output folder. In both cases the source must be
        append-only: changes to previously read rows or files raise ``DataQualityError``.
        """
        settings = self.settings
        schema = with_id_type(schema or TABLES[name], settings.id_type)
        folder = table_path(self.data_dir, name, settings)
        source_format = settings.source_format
        path_exists = source_format != "catalog" and files.exists(self.spark, folder)
        if path_exists and files.is_folder(self.spark, folder):
            options = READ_OPTIONS if source_format == "csv" else {}
            self._record_files(name, folder)
        else:
            options = {"recursiveFileLookup": True}
            folder = self._stage_new_rows(name, schema)
            source_format = "parquet"
        static_df = self.spark.read.load(folder, source_format, **options)
        files_per_batch = min(
            math.ceil(len(static_df.inputFiles()) / settings.stream_batches),
            _MAX_FILES_PER_BATCH,
        )
        # Raise maxFileAge: by default, the source ignores files over a week older than the newest one it has seen.
        stream_df = self.spark.readStream.load(
            folder,
            source_format,
            static_df.schema,
            **options,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        return (typed_cells if source_format == "csv" else conform)(
            stream_df, schema, name
        )

    def pin_partitions(self, name: str) -> int | None:
        """Pin and return the partition count so the stream can deduplicate without an extra shuffle.

        By default, Spark reshuffles on all columns to route rows to the same state partition after a restart.
        The caller must guarantee this instead, by always calling ``repartition`` with the same columns and this count,
        which is saved on first start. Returns None if existing state already uses Spark's default partitioning.
        """
        spark = self.spark
        checkpoint_dir = self.path("stream_progress", name)
        metadata_path = f"{checkpoint_dir}/partitions.json"
        if not any(
            batch.isdigit()
            for batch in files.children(spark, f"{checkpoint_dir}/offsets")
        ):
            files.write_json(
                spark,
                metadata_path,
                self.settings.state_partitions
                or int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)),
            )
        elif not files.exists(spark, metadata_path):
            return None
        num_partitions = files.read_json(
            spark, metadata_path, f"the number of partitions of {name}"
        )
        self._stream_conf |= {
            _SHUFFLE_PARTITIONS_CONF: str(num_partitions),
            _STRICT_DISTRIBUTION_CONF: "false",
        }
        return num_partitions

    def catch_up(self, name: str, stream_df: DataFrame, sink: Sink) -> None:
        """Send all available micro-batches to ``sink``, then stop. Batch names are stable across replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not sink(batch_df, f"{name}-{batch_id}"):
                # Force evaluation: Spark commits a replayed batch's state only if its rows are recomputed.
                batch_df.write.format("noop").mode("append").save()

        with self._state_settings():
            query = (
                stream_df.writeStream.foreachBatch(process_batch)
                .option("checkpointLocation", self.path("stream_progress", name))
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _record_files(self, name: str, folder: str) -> None:
        """Record file sizes and raise if one changed. Spark never rereads a file, so it would miss appended rows."""
        files_df = self.spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True
        ).select("path", "length")
        file_log = AppendLog(self.spark, self.path("feeds", f"{name}-files"))
        if batches := file_log.batches():
            files_df = files_df.exceptAll(file_log.read())
            if changed_file := files_df.join(
                file_log.read(), "path", "left_semi"
            ).first():
                raise DataQualityError(
                    f"{changed_file.path} has changed since it was read; deliver new rows in new files"
                )
        if not files_df.isEmpty():
            file_log.append(files_df, f"{len(batches):09d}")

    def _stage_new_rows(self, name: str, schema: Schema) -> str:
        """Append the table's new rows to its staging log and return the staging folder."""
        new_rows_df = source_df = read_source(
            self.spark, self.data_dir, name, self.settings, schema
        )
        staging_log = AppendLog(self.spark, self.path("feeds", name))
        if batches := staging_log.batches():
            if not staging_log.read().exceptAll(source_df).isEmpty():
                raise DataQualityError(
                    f"rows of {name} have changed or gone since they were read; use a new output folder"
                )
            new_rows_df = source_df.exceptAll(staging_log.read())
        if (num_rows := new_rows_df.count()) or not batches:
            staging_log.append(
                new_rows_df,
                f"{len(batches):09d}",
                rows_per_file=math.ceil(num_rows / self.settings.stream_batches),
            )
        return staging_log.folder

    @contextmanager
    def _state_settings(self) -> Iterator[None]:
        """Temporarily apply the streaming config. A query copies the session config at startup, so it can be restored."""
        conf = self.spark.conf
        with _query_start_lock:
            overrides = {
                key: conf.get(key, value)
                for key, value in _ROCKSDB_STATE_STORE_CONF.items()
            }
            if self.settings.state_partitions:
                overrides[_SHUFFLE_PARTITIONS_CONF] = str(
                    self.settings.state_partitions
                )
            overrides |= self._stream_conf
            original_conf = {key: conf.get(key, None) for key in overrides}
            try:
                for key, value in overrides.items():
                    conf.set(key, value)
                yield
            finally:
                for key, value in original_conf.items():
                    if value is None:
                        conf.unset(key)
                    else:
                        conf.set(key, value)
