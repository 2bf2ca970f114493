"""Single-pass profiling of model rows for both the feature health report and redundant feature pair detection."""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelcast.columns import (
    FeatureLists,
    get_categorical_features,
    column_of,
    get_all_features,
    get_numeric_features,
)
from funnelcast.operators.correlation import MOMENT_SCHEMA, task_moments
from funnelcast.runtime import Batches, checkpoint, map_batches
from funnelcast.sources.schemas import require_features

COUNT_COLUMNS = ("n_rows", "n_deals", "won_deals", "n_known", "n_zeros")

_COUNT_SCHEMA = ", ".join(
    [
        "model_name string, feature string, category string",
        *(f"{name} bigint" for name in COUNT_COLUMNS),
    ]
)


def profile_partitions(
    df: DataFrame, features: FeatureLists
) -> tuple[DataFrame, DataFrame]:
    """Return each partition's ``COUNT_COLUMNS`` per model and feature, and its ``task_moments``.

    The counts also include a row for each distinct ``category`` in the partition. Every deal has one row at
    age 0, so no distinct count of deals is needed.
    """
    categorical_cols = set(
        map(column_of, get_all_features(get_categorical_features(df, features)))
    )
    feature_exprs = (
        name if name in categorical_cols else f"double({name}) AS {name}"
        for name in require_features(df, features)
    )
    input_df = df.selectExpr(
        "model_name",
        "int(snapshot_age_days = 0) AS _is_deal",
        "label_won",
        *feature_exprs,
    )
    schema = StructType.fromDDL(
        f"counts struct<{_COUNT_SCHEMA}>, moments struct<{MOMENT_SCHEMA}>"
    )
    profile_fn = partial(
        _profile_batches,
        features=features,
        numbers=get_numeric_features(df, features),
        schema=to_arrow_schema(schema),
    )
    profiles_df = checkpoint(map_batches(input_df, profile_fn, schema))
    counts_df, moments_df = (
        profiles_df.where(f"{field} IS NOT NULL").select(f"{field}.*")
        for field in schema.names
    )
    return counts_df, moments_df


def _profile_batches(
    batches: Batches, features: FeatureLists, numbers: FeatureLists, schema: pa.Schema
) -> Batches:
    counts = defaultdict(lambda: np.zeros(len(COUNT_COLUMNS), np.int64))
    categories = set()

    def accumulate_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        for model in features.keys() & pc.unique(batch["model_name"]).to_pylist():
            model_batch = batch.filter(pc.equal(batch["model_name"], model))
            is_deal = model_batch["_is_deal"].to_numpy()
            totals = (
                len(model_batch),
                is_deal.sum(),
                is_deal @ model_batch["label_won"].to_numpy(),
            )
            for name in features[model]:
                column, n_zeros = model_batch[column_of(name)], 0
                if name in numbers[model]:
                    n_zeros = pc.equal(column, 0.0).true_count
                else:
                    categories.update(
                        (model, name, value) for value in column.unique().to_pylist()
                    )
                counts[model, name] += (
                    *totals,
                    len(model_batch) - column.null_count,
                    n_zeros,
                )
        return batch

    count_type, moment_type = schema.types
    for moments in task_moments(map(accumulate_counts, batches), numbers):
        yield pa.record_batch(
            [pa.nulls(len(moments), count_type), moments.to_struct_array()], schema
        )
    records = [
        (*key, None, *feature_counts.tolist()) for key, feature_counts in counts.items()
    ]
    records += [
        (*category_key, *[0] * len(COUNT_COLUMNS)) for category_key in categories
    ]
    yield pa.record_batch(
        [pa.array(records, count_type), pa.nulls(len(records), moment_type)], schema
    )
