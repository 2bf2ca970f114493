"""Save and load search indexes and whitening transforms, so later sessions can use them without rereading the corpus.

Each directory holds Parquet tables and ``manifest.json``. The manifest is written last, so an incomplete save cannot
be loaded. Nothing is ever overwritten: the target directory must be new or empty.
"""

from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from funnelcast.errors import SettingsError
from funnelcast.llm.batches import flatten_list_array, to_list_array
from funnelcast.llm.lexical_search import SearchIndex
from funnelcast.llm.max_sketches import IndexSettings
from funnelcast.llm.whitening import Whitening
from funnelcast.runtime import map_concurrently
from funnelcast.sources import files


def save_search_index(spark: SparkSession, index: SearchIndex, path: str) -> None:
    """Save an index and its settings, even if it is empty. The executors write its tables without a shuffle."""
    tables = {"blocks": index.blocks, "frequencies": index.frequencies}
    _save_with_manifest(
        spark,
        path,
        tables,
        {"n_docs": index.n_docs, "settings": asdict(index.settings)},
    )


def load_search_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load a saved index, which returns the same hits and scores as the original. Searches read its files in place."""
    manifest = files.read_json(
        spark, f"{path}/manifest.json", "the manifest of the search index"
    )
    blocks_df, frequencies_df = (
        spark.read.parquet(f"{path}/{name}") for name in ("blocks", "frequencies")
    )
    return SearchIndex(
        blocks_df,
        frequencies_df,
        manifest["n_docs"],
        IndexSettings(**manifest["settings"]),
    )


def save_whitening(spark: SparkSession, whitening: Whitening, path: str) -> None:
    """Save a whitening transform, even an empty one, as one (``component``, ``variance``, ``axis``) row per axis."""
    n_dims, n_components = whitening.axes.shape
    axes = to_list_array(whitening.axes.T.ravel(), np.arange(n_components + 1) * n_dims)
    table = pa.table(
        {
            "component": np.arange(1, n_components + 1),
            "variance": whitening.variances,
            "axis": axes,
        }
    )
    manifest = {
        "n": whitening.n,
        "total_variance": whitening.total_variance,
        "mean": whitening.mean.tolist(),
    }
    _save_with_manifest(spark, path, {"axes": spark.createDataFrame(table)}, manifest)


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load a saved whitening transform bit for bit, so newly whitened vectors are comparable with earlier ones."""
    manifest = files.read_json(
        spark, f"{path}/manifest.json", "the manifest of the whitening"
    )
    table = spark.read.parquet(f"{path}/axes").toArrow().sort_by("component")
    mean = np.array(manifest["mean"])
    axes = (
        flatten_list_array(table["axis"].combine_chunks())[0]
        .reshape(len(table), len(mean))
        .T
    )
    return Whitening(
        manifest["n"],
        mean,
        axes,
        table["variance"].to_numpy(),
        manifest["total_variance"],
    )


def _save_with_manifest(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, DataFrame],
    manifest: dict[str, Any],
) -> None:
    if files.children(spark, path):
        raise SettingsError(f"{path} is not empty; nothing saved is ever overwritten")
    map_concurrently(tables, lambda name: tables[name].write.parquet(f"{path}/{name}"))
    files.write_json(spark, f"{path}/manifest.json", manifest)
