"""Read input tables in any supported format, and read and write the intermediate Parquet tables shared by jobs."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.errors import MissingInputError
from funnelcast.runtime import stored
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources import files
from funnelcast.sources.csv_files import read_csv
from funnelcast.sources.schemas import TABLES, Schema, conform, with_id_type

_MIN_BYTES_PER_TASK = 200 * 1024
_BYTES_PER_SCAN_TASK = 128 * 1024 * 1024


def table_path(data_dir: str, name: str, settings: Settings = DEFAULTS) -> str:
    """Return the path of an input table's file or folder, named after the table and its format."""
    return f"{str(data_dir).rstrip('/')}/{name}.{settings.source_format}"


def has_source(
    spark: SparkSession, data_dir: str, name: str, settings: Settings = DEFAULTS
) -> bool:
    """Check whether an input table exists in the folder or catalog."""
    if settings.source_format == "catalog":
        return spark.catalog.tableExists(f"{data_dir}.{name}")
    return files.exists(spark, table_path(data_dir, name, settings))


def open_source(
    spark: SparkSession, data_dir: str, name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read an input table from the catalog or a self-describing file format, using its stored schema."""
    if settings.source_format != "catalog":
        path = files.require_path(
            spark, table_path(data_dir, name, settings), f"table {name}"
        )
        return spark.read.load(path, settings.source_format)
    if not spark.catalog.tableExists(f"{data_dir}.{name}"):
        raise MissingInputError(f"table {name} not found in {data_dir}")
    return spark.read.table(f"{data_dir}.{name}")


def read_source(
    spark: SparkSession,
    data_dir: str,
    name: str,
    settings: Settings = DEFAULTS,
    schema: Schema | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Read an input table and cast it to its declared schema. Raise if a column is missing."""
    schema = with_id_type(schema or TABLES[name], settings.id_type)
    if settings.source_format == "csv":
        return stage_csv_as_parquet(
            spark, table_path(data_dir, name, settings), schema, keep_extra
        )
    return conform(
        open_source(spark, data_dir, name, settings), schema, name, keep_extra
    )


def stage_csv_as_parquet(
    spark: SparkSession, path: str, schema: Schema, keep_extra: bool = False
) -> DataFrame:
    """Parse a CSV file or folder once and stage it as Parquet for parallel reads.

    Multiline CSV files are not splittable, so downstream work would otherwise run in a single task per file.
    """
    df = read_csv(spark, path, schema, keep_extra)
    num_files, size_bytes = files.get_file_count_and_size(spark, path)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_SCAN_TASK
    )
    return stored(df.repartition(num_partitions) if num_files < num_partitions else df)


def repartition_small_input(rows: DataFrame, path: str, unique_key: str) -> DataFrame:
    """Repartition if scanning ``path`` would underuse the available cores. Large inputs are not shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_files, size_bytes = files.get_file_count_and_size(rows.sparkSession, path)
    num_scan_tasks = max(num_files, size_bytes // _BYTES_PER_SCAN_TASK)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions, unique_key)
        if num_partitions > 2 * num_scan_tasks
        else rows
    )


def write_table(
    rows: DataFrame, folder: str, parts: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Overwrite an entire Parquet table and read it back.

    ``parts`` maps each partition column to its expected values. Expected partitions with no rows are written
    empty, so readers can distinguish an empty partition from a missing one.
    """
    spark, parts = rows.sparkSession, parts or {}
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*parts).parquet(files.require_safe_to_overwrite(spark, folder))
    for values in product(*parts.values()):
        path = partition_path(folder, dict(zip(parts, values)))
        if not files.exists(spark, path):
            rows.drop(*parts).limit(0).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(folder)


def overwrite_partitions(
    rows: DataFrame, folder: str, column: str, values: Sequence[object]
) -> DataFrame:
    """Overwrite the given partitions of a Parquet table and read them back, leaving other partitions unchanged."""
    spark = rows.sparkSession
    files_by_partition = {
        path: files.children(spark, path)
        for path in (partition_path(folder, {column: value}) for value in values)
    }
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(column).parquet(folder)
    for path, old_files in files_by_partition.items():
        if old_files and files.children(spark, path) == old_files:
            # Dynamic overwrite skips partitions that receive no rows, so clear their stale data explicitly.
            rows.drop(column).limit(0).write.mode("overwrite").parquet(path)
    table_df = spark.read.schema(rows.schema).parquet(folder)
    return table_df.filter(F.col(column).isin(*values)).select(*rows.columns)


def read_table(
    spark: SparkSession, folder: str, description: str, **partition_spec: str
) -> DataFrame:
    """Read a table written by ``write_table``, or one of its partitions. Raise if it is missing or incomplete."""
    if not files.is_complete(spark, folder):
        raise MissingInputError(f"{description} not found at {folder}")
    return spark.read.option("basePath", folder).parquet(
        files.require_path(spark, partition_path(folder, partition_spec), description)
    )


def partition_path(folder: str, partition_spec: Mapping[str, object]) -> str:
    """Return the Hive-style path of a partition."""
    return "/".join(
        [folder, *(f"{column}={value}" for column, value in partition_spec.items())]
    )
