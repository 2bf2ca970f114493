"""Helpers for truncating lineage, moving small datasets to and from the driver, and running actions concurrently."""

import pickle
import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar, copy_context
from functools import partial, reduce, wraps
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelcast.errors import DataQualityError, SettingsError

Key = TypeVar("Key")
Result = TypeVar("Result")
Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FUSED_COLUMNS = "spark.sql.codegen.maxFields"
_FUSED_BYTES = "spark.sql.codegen.hugeMethodLimit"

_registering = threading.Lock()
_configuring = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str | None] = {}
_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if needed.

    The path comes from ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _registering:
        if not sc.getCheckpointDir():
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise SettingsError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="funnelcast-")
            )
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/funnelcast/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path under the checkpoint directory and delete it recursively on exit."""
    temp_dir = scratch_path(spark, label)
    try:
        yield temp_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Use only for configs that do not affect results.

    Overrides are reference-counted, so they may overlap across threads; the last to exit restores the original value.
    """
    session_key = spark, key
    with _configuring:
        if not _conf_ref_counts[session_key]:
            _original_conf_values[session_key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
        _conf_ref_counts[session_key] += 1
    try:
        yield
    finally:
        with _configuring:
            _conf_ref_counts[session_key] -= 1
            if not _conf_ref_counts[session_key]:
                del _conf_ref_counts[session_key]
                if (original_value := _original_conf_values.pop(session_key)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


@contextmanager
def wide_rows() -> Iterator[None]:
    """Limit whole-stage codegen to narrow schemas. Works as a context manager or a decorator.

    For a deal's 60 to 80 columns, codegen produces one huge method that the JVM JIT-compiles late or not at all.
    """
    spark = SparkSession.active()
    with session_setting(spark, _FUSED_COLUMNS, "32"), session_setting(
        spark, _FUSED_BYTES, "8000"
    ):
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the data survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet, for column pruning and accurate join size estimates.

    Inside ``working_tables``, shuffle files are deleted as soon as the table is written. Spark would otherwise keep
    them until the driver runs garbage collection, so an operator would need disk space for all its steps at once.
    """
    working_dir = _working_folder.get()
    path = (
        f"{working_dir}/table-{uuid.uuid4().hex}"
        if working_dir
        else scratch_path(rows.sparkSession, "table")
    )
    with (
        session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true")
        if working_dir
        else nullcontext()
    ):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored_together(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently with ``stored``, in the caller's ``working_tables`` scope."""
    return run_concurrently(*(partial(copy_context().run, stored, df) for df in frames))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables this thread materializes with ``stored`` inside the block when it exits, even on error."""
    with temporary_folder(spark, "work") as working_dir:
        token = _working_folder.set(working_dir)
        try:
            yield
        finally:
            _working_folder.reset(token)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result with ``stored`` and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with working_tables(SparkSession.active()):
            return caller_context.run(stored, operator(*args, **kwargs))

    return wrapper


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local records, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a result that is expected to be small. Raises instead of truncating if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise DataQualityError(f"found more than {max_rows} {description}")
    return collected


def union_all(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)


def enable_pickle_by_value() -> None:
    """Register this package for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``task`` with ``mapInArrow``, shipping its code to the executors."""
    enable_pickle_by_value()
    return rows.mapInArrow(task, schema)


def once_per_worker(
    spark: SparkSession, factory: Callable[[], Result]
) -> Callable[[], Result]:
    """Broadcast ``factory`` and return a getter for tasks that calls it once per Python worker and caches the result."""
    enable_pickle_by_value()
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> Result:
        if "result" not in broadcast.value:
            broadcast.value["result"] = pickle.loads(broadcast.value["build"])()
        return broadcast.value["result"]

    return get_or_create


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    keys: Iterable[Key], action: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Call ``action`` on each key using ``run_concurrently`` and return the results by key."""
    keys = list(keys)
    return dict(zip(keys, run_concurrently(*(partial(action, key) for key in keys))))
