"""CSV reports that are overwritten atomically, either in full or for selected model or direction partitions."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from funnelcast.runtime import create_local_df, union_all
from funnelcast.sources import files
from funnelcast.sources.csv_files import READ_OPTIONS, write_csv
from funnelcast.sources.releases import Release, Releases
from funnelcast.sources.schemas import identifier
from funnelcast.sources.tables import partition_path


class Report:
    """The releases of one report. A part is a subfolder such as ``model_name=suspect``, or '' if there are none."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.releases = Releases(spark, folder, "the report")

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        overwrite_values: Mapping[str, Sequence[str]] | None = None,
    ) -> Release:
        """Publish ``df`` partitioned by the ``partition_by`` columns, preserving row order.

        Overwrites the whole report by default. With ``overwrite_values``, overwrites only the partitions present in
        ``df`` and those whose leading partition columns match the given values, even if they receive no rows.
        All other partitions are carried over.
        """

        def write(path: str) -> dict[str, Any]:
            write_csv(df, path, partition_by)
            partitions = files.glob_folders(
                self.spark, path, [f"{column}=*" for column in partition_by]
            )
            return {
                "columns": df.columns,
                "by": list(partition_by),
                "parts": partitions,
            }

        def get_unchanged_paths(old: Release, new: Release) -> list[str]:
            if (
                not (partition_by and overwrite_values)
                or old.notes["by"] != new.notes["by"]
            ):
                return []
            overwritten = [
                partition_path("", dict(zip(overwrite_values, values)))
                for values in product(*overwrite_values.values())
            ]
            prefixes = tuple(
                f"{partition.lstrip('/')}/"
                for partition in (*overwritten, *new.notes["parts"])
            )
            return [
                path
                for partition, path in _get_partitions(old).items()
                if not f"{partition}/".startswith(prefixes)
            ]

        return self.releases.publish(write, carry=get_unchanged_paths)

    def parts(self, release_number: int | None = None) -> dict[str, str]:
        """Map each partition of a release (default: latest) to its CSV folder. Raise if the release is missing."""
        return _get_partitions(self.releases.get(release_number))

    def read(self, release_number: int | None = None) -> DataFrame:
        """Read a release (default: latest) with all columns as strings, including the partition columns."""
        release = self.releases.get(release_number)
        schema_ddl = ", ".join(
            f"{identifier(name)} string" for name in release.notes["columns"]
        )
        partition_dfs = [
            self.spark.read.options(
                **READ_OPTIONS, basePath=path.removesuffix(partition)
            ).csv(path)
            for partition, path in _get_partitions(release).items()
        ]
        string_dfs = (
            df.withColumns(
                {name: df[name].cast("string") for name in release.notes["by"]}
            )
            for df in partition_dfs
        )
        return union_all(create_local_df(self.spark, [], schema_ddl), *string_dfs)


def _get_partitions(release: Release) -> dict[str, str]:
    depth = len(release.notes["by"])
    carried_partitions = {
        "/".join(path.split("/")[-depth:]): path for path in release.carried
    }
    new_partitions = {
        partition: f"{release.path}/{partition}".rstrip("/")
        for partition in release.notes["parts"]
    }
    return dict(sorted((carried_partitions | new_partitions).items()))
