"""Bucketed storage for the four large CRM tables, so jobs do not have to shuffle them on every run.

Opportunities and stage history are co-bucketed by opportunity, so aggregating the history and joining it back needs no
shuffle. Tasks and meetings are bucketed by account. Skewed accounts, such as house accounts, are salted across buckets
so that no single file or Spark task holds all of their rows.

The files are published as a release and registered as external tables in the session catalog when opened, so any later
session can read them without a metastore. Each delivery publishes a release that carries over unchanged segments.
"""

import hashlib
import math
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.errors import DataQualityError, MissingInputError, SettingsError
from funnelcast.functions.sql import aliased_columns, quote
from funnelcast.operators.joins import join_lookup
from funnelcast.runtime import map_concurrently, union_all
from funnelcast.settings import Settings
from funnelcast.sources import files
from funnelcast.sources.releases import Release, Releases
from funnelcast.sources.schemas import CRM_SOURCES, conform
from funnelcast.sources.tables import has_source, open_source, read_source, table_path

SALT_COLUMN = "_piece"

# Table name -> (bucket columns, additional sort columns).
STORE_TABLES = {
    "opportunities": (["opportunity_id"], []),
    "stage_history": (["opportunity_id"], ["slice_start"]),
    "tasks": (["account_id", SALT_COLUMN], ["activity_date", "created_date"]),
    "meetings": (["account_id", SALT_COLUMN], ["activity_date", "created_date"]),
}

_SEGMENT_COLUMN = "_segment"
# Besides table layouts, release metadata lists all ingested deliveries and the tables the release wrote no files for.
_DELIVERIES = "deliveries"
_UNTOUCHED = "untouched"
_ROWS_PER_BUCKET = 8_000_000
_MIN_BUCKETS = 8
# Salt groups are hashed to buckets, so each must be much smaller than a bucket for bucket sizes to be balanced.
_SALT_GROUPS_PER_BUCKET = 8


def update_store(
    spark: SparkSession, data_dir: str, folder: str, settings: Settings
) -> Release:
    """Return the store in ``folder``, rebuilding it with all rows and columns unless the source fingerprint matches."""

    def write(path: str) -> dict[str, Any]:
        return _write_tables(
            _read_sources(spark, data_dir, STORE_TABLES, settings), path
        )

    return _store_releases(spark, folder).publish(
        write, _fingerprint_sources(spark, data_dir, STORE_TABLES, settings)
    )


def add_delivered_sources(
    spark: SparkSession, delivery_dir: str, folder: str, settings: Settings
) -> Release:
    """Run ``ingest_delivery`` on the store tables in ``delivery_dir``, using their fingerprint as the delivery ID."""
    names = [
        name for name in STORE_TABLES if has_source(spark, delivery_dir, name, settings)
    ]
    if not names:
        raise MissingInputError(
            f"none of {', '.join(STORE_TABLES)} found in {delivery_dir}"
        )
    incoming_dfs = _read_sources(spark, delivery_dir, names, settings)
    return ingest_delivery(
        spark,
        incoming_dfs,
        folder,
        _fingerprint_sources(spark, delivery_dir, names, settings),
    )


def ingest_delivery(
    spark: SparkSession,
    incoming_dfs: Mapping[str, DataFrame],
    folder: str,
    delivery_id: str,
    max_segments: int = 16,
) -> Release:
    """Atomically ingest ``incoming_dfs`` into the store. Idempotent for a given ``delivery_id``.

    Tasks and meetings are appended as a new segment with the same bucket count, without scanning existing data. A table
    that has reached ``max_segments`` is instead compacted into one segment, and its bucket count is recomputed.
    Opportunities and stage history are upserted: incoming rows replace all existing rows for the same opportunity,
    which rewrites the table. Omitted tables are unchanged. The first delivery creates the store and needs all four.
    """
    releases = _store_releases(spark, folder)
    if unknown_tables := sorted(incoming_dfs.keys() - STORE_TABLES.keys()):
        raise SettingsError(f"the CRM store does not hold {', '.join(unknown_tables)}")
    if not releases.current() and incoming_dfs.keys() == STORE_TABLES.keys():
        return releases.publish(
            lambda path: _write_tables(incoming_dfs, path)
            | {_DELIVERIES: [delivery_id]}
        )
    store = releases.get()
    if delivery_id in (ingested_ids := store.notes.get(_DELIVERIES, [])):
        return store
    unchanged_tables = [name for name in STORE_TABLES if name not in incoming_dfs]
    append_tables = [
        name
        for name in incoming_dfs
        if _is_bucketed_by_account(name)
        and len(list_segments(store, name)) < max_segments
    ]

    def ingest_table(name: str, path: str) -> dict[str, Any]:
        existing_df = open_table(spark, store, name).drop(SALT_COLUMN)
        num_buckets = store.notes[name]["buckets"]
        df = conform(
            incoming_dfs[name],
            dict(existing_df.dtypes),
            f"the delivery of {name}",
            keep_extra=True,
        )
        if extra_columns := df.columns[len(existing_df.columns) :]:
            raise DataQualityError(
                f"the stored {name} have no {', '.join(extra_columns)}; build the store anew"
            )
        if not _is_bucketed_by_account(name):
            df = union_all(
                df,
                existing_df.join(
                    df.select("opportunity_id").distinct(),
                    "opportunity_id",
                    "left_anti",
                ),
            )
        elif name not in append_tables:
            df = union_all(df, existing_df)
            num_buckets = _n_buckets(spark, df.count())
        return _write_buckets(df, name, path, num_buckets)

    def write(path: str) -> dict[str, Any]:
        layouts = map_concurrently(incoming_dfs, lambda name: ingest_table(name, path))
        return (
            store.notes
            | layouts
            | {_UNTOUCHED: unchanged_tables, _DELIVERIES: [*ingested_ids, delivery_id]}
        )

    carried_segments = [
        path
        for name in (*unchanged_tables, *append_tables)
        for path in list_segments(store, name)
    ]
    return releases.publish(write, carry=lambda *_: carried_segments)


def get_current_store(spark: SparkSession, folder: str) -> Release:
    """Return the store's current release. Raise ``MissingInputError`` if there is none."""
    return _store_releases(spark, folder).get()


def list_segments(store: Release, name: str) -> list[str]:
    """List a table's segment folders, oldest first. Each has at most one file per bucket."""
    carried_segments = [path for path in store.carried if path.endswith(f"/{name}")]
    return (
        carried_segments
        if name in store.notes.get(_UNTOUCHED, ())
        else [*carried_segments, f"{store.path}/{name}"]
    )


def open_table(spark: SparkSession, store: Release, name: str) -> DataFrame:
    """Register and read a store table with its bucketing metadata. Account-bucketed tables include ``SALT_COLUMN``.

    Segments are registered as partitions, so a single task reads a bucket's files across all segments.
    """
    (bucket_columns, sort_columns), layout = STORE_TABLES[name], store.notes[name]
    locations = [
        quote(files.qualify_path(spark, path)) for path in list_segments(store, name)
    ]
    table = _catalog_name(locations, name)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} ({layout["columns"]}, {_SEGMENT_COLUMN} INT) USING parquet
        PARTITIONED BY ({_SEGMENT_COLUMN})
        CLUSTERED BY ({", ".join(bucket_columns)}) SORTED BY ({", ".join([*bucket_columns, *sort_columns])}) INTO {layout["buckets"]} BUCKETS
        LOCATION {locations[-1]}"""
    )
    partitions = (
        f"PARTITION ({_SEGMENT_COLUMN} = {index}) LOCATION {path}"
        for index, path in enumerate(locations)
    )
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}")
    return spark.read.table(table).drop(_SEGMENT_COLUMN)


def _read_sources(
    spark: SparkSession, data_dir: str, names: Iterable[str], settings: Settings
) -> dict[str, DataFrame]:
    return map_concurrently(
        names,
        lambda name: read_source(spark, data_dir, name, settings, keep_extra=True),
    )


def _write_tables(tables: Mapping[str, DataFrame], path: str) -> dict[str, Any]:
    row_counts = map_concurrently(tables, lambda name: tables[name].count())
    row_counts["opportunities"] = row_counts["stage_history"] = max(
        row_counts["opportunities"], row_counts["stage_history"]
    )
    bucket_counts = {
        name: _n_buckets(df.sparkSession, row_counts[name])
        for name, df in tables.items()
    }
    return map_concurrently(
        tables,
        lambda name: _write_buckets(tables[name], name, path, bucket_counts[name]),
    )


def _n_buckets(spark: SparkSession, num_rows: int) -> int:
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(math.ceil(num_rows / _ROWS_PER_BUCKET), _MIN_BUCKETS), max_buckets)


def _is_bucketed_by_account(name: str) -> bool:
    return SALT_COLUMN in STORE_TABLES[name][0]


def _write_buckets(
    df: DataFrame, name: str, path: str, num_buckets: int
) -> dict[str, Any]:
    """Write one sorted file per bucket, and return the bucket count and schema needed to register the table."""
    spark, (bucket_columns, sort_columns) = df.sparkSession, STORE_TABLES[name]
    if _is_bucketed_by_account(name):
        df = _salt_skewed_accounts(
            df,
            next(iter(CRM_SOURCES[name])),
            df.count() // (num_buckets * _SALT_GROUPS_PER_BUCKET) + 1,
        )
    writer = (
        df.repartition(num_buckets, *bucket_columns)
        .write.bucketBy(num_buckets, *bucket_columns)
        .sortBy(*bucket_columns, *sort_columns)
    )
    writer.saveAsTable(
        _catalog_name(path, name),
        "parquet",
        path=files.qualify_path(spark, f"{path}/{name}"),
    )
    return {"buckets": num_buckets, "columns": df.schema.toNullable().toDDL()}


def _salt_skewed_accounts(
    df: DataFrame, id_column: str, rows_per_salt: int
) -> DataFrame:
    """Add ``SALT_COLUMN`` to split skewed accounts into groups of about ``rows_per_salt`` rows. Others get salt 0."""
    salt_counts_df = df.groupBy("account_id").agg(
        *aliased_columns(_pieces=f"ceil(count(*) / {rows_per_salt})")
    )
    # Safe to broadcast: each skewed account exceeds one salt group, so their count is below the target group count.
    skewed_accounts_df = F.broadcast(salt_counts_df.filter("_pieces > 1"))
    salt_expr = (
        f"int(pmod(xxhash64({id_column}), coalesce(_pieces, 1))) AS {SALT_COLUMN}"
    )
    return join_lookup(df, skewed_accounts_df, ["account_id"]).selectExpr(
        "* EXCEPT (_pieces)", salt_expr
    )


def _fingerprint_sources(
    spark: SparkSession, data_dir: str, names: Iterable[str], settings: Settings
) -> str:
    return _digest(
        [
            data_dir,
            settings.id_type,
            *(_get_source_signature(spark, data_dir, name, settings) for name in names),
        ]
    )


def _get_source_signature(
    spark: SparkSession, data_dir: str, name: str, settings: Settings
) -> object:
    """Return a signature that changes when a source's files are added, removed or replaced."""
    if settings.source_format == "catalog":
        return sorted(open_source(spark, data_dir, name, settings).inputFiles())
    path = files.require_path(
        spark, table_path(data_dir, name, settings), f"table {name}"
    )
    return files.get_file_count_and_size(spark, path), files.last_modified(spark, path)


def _store_releases(spark: SparkSession, folder: str) -> Releases:
    return Releases(spark, folder, "the CRM store", keep=1)


def _catalog_name(location: object, name: str) -> str:
    return f"funnelcast_{_digest(location)}_{name}"


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]
