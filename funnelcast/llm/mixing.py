"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

All documents in a source have the same fractional sampling rate. Rounding each one independently would miss the
source's target by a random amount. Instead, pairs of documents transfer fractional mass, measured in words, until
one has an integer count. Each transfer preserves both expected values and the total, so only a source's last
remaining fraction introduces error: at most half a document.

Rounding runs in cells of bounded size. Each cell passes its one remainder up a tree, so no source has to fit in one task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.errors import SettingsError
from funnelcast.functions.sql import aliased_columns
from funnelcast.llm.batches import groups, in_small_batches, apply_text_udf
from funnelcast.llm.lookups import fingerprint, unused_column_name, with_lookup
from funnelcast.llm.words import count_words
from funnelcast.operators.joins import join_lookup
from funnelcast.operators.ordering import with_rank, with_running_totals
from funnelcast.runtime import Batches, map_batches, stored, union_all

_RESULT_COLUMNS = ("size", "source_size", "target", "copies")


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights from ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources_df = docs.select(F.col(source_column).alias("source")).distinct()
    weight_index = ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
    return with_rank(sources_df, ["source IS NULL", "source"]).select(
        F.col("source").alias(source_column),
        F.lit(list(map(float, weight_cycle)))[weight_index].alias("weight"),
    )


@in_small_batches
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    max_copies: int = 3,
    total_words: int | None = None,
    seed: int = 0,
    cell_size: int = 4096,
    name: str = "mix",
) -> DataFrame:
    """Add a struct column ``name`` with the row's ``size`` in words, ``source_size``, ``target`` and ``copies``.

    ``total_words`` (by default, the input word count) is split across sources by the ``weight`` column of ``weights``.
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed by weight.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and multiple weights for
    a source are summed. Null or blank text has size 0 and no copies; long text is not truncated. Rows with the same
    id, source and text are rounded as one unit and get the same number of copies. Sampling depends only on the rows
    and ``seed``, not on row order or partitioning. All rows and columns are preserved, except that an existing
    ``name`` column is replaced. Empty input yields empty output.
    """
    if max_copies < 1 or cell_size < 2:
        raise SettingsError("max_copies must be at least 1 and cell_size at least 2")
    text = F.col(text_column).cast("string")
    source = F.col(source_column)
    key = fingerprint(F.lit(seed), F.col(id_column), source.isNull(), source, text)
    word_counts_df = docs.select(
        key.alias("key"),
        source.alias("source"),
        apply_text_udf(count_words, text, "bigint").alias("size"),
    )
    units_df = stored(
        word_counts_df.groupBy("key", "source", "size").agg(F.sum("size").alias("mass"))
    )
    source_weights_df = weights.groupBy(source.alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    targets_df = _with_targets(units_df, source_weights_df, max_copies, total_words)
    sampling_rate = f"if(size = 0, 0d, least(target / source_size, {max_copies}))"
    unrounded_df = join_lookup(units_df, targets_df, ["source"]).selectExpr(
        "* EXCEPT (n_units)",
        f"floor({sampling_rate}) AS copies",
        f"{sampling_rate} - floor({sampling_rate}) AS fraction",
        f"ceil(n_units / {cell_size}) AS n_cells",
    )
    plan_column = unused_column_name(docs, "_planned")
    joined_df = with_lookup(
        docs,
        key,
        _round_by_tree(unrounded_df, cell_size).select("key", *_RESULT_COLUMNS),
        plan_column,
    )
    return joined_df.withColumn(name, F.col(plan_column).dropFields("key")).drop(
        plan_column
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row, unchanged, once per copy that ``plan_mix`` assigns to it with the same options."""
    plan_column = unused_column_name(docs, "_mix")
    copy_column = unused_column_name(docs, "_copy")
    repeats = F.array_repeat(F.lit(0), F.col(plan_column)["copies"].cast("int"))
    return (
        plan_mix(docs, weights, name=plan_column, **options)
        .withColumn(copy_column, F.explode(repeats))
        .drop(plan_column, copy_column)
    )


def pivotal_round(
    fractions: np.ndarray, masses: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round fractions pairwise until at most one is neither 0 nor 1, preserving the sum of ``fractions * masses``."""
    allocated = fractions * masses
    while len(pending := np.flatnonzero((allocated > 0) & (allocated < masses))) > 1:
        first, second = pending[:-1:2], pending[1::2]
        pair_total = allocated[first] + allocated[second]
        first_max = np.minimum(pair_total, masses[first])
        second_max = np.minimum(pair_total, masses[second])
        first_gain = first_max - allocated[first]
        second_gain = second_max - allocated[second]
        first_selected = (
            rng.random(len(pair_total)) * (first_gain + second_gain) < second_gain
        )
        allocated[first] = np.where(first_selected, first_max, pair_total - second_max)
        allocated[second] = np.where(first_selected, pair_total - first_max, second_max)
    return np.minimum(allocated / np.maximum(masses, 1), 1)


def _with_targets(
    units_df: DataFrame,
    source_weights_df: DataFrame,
    max_copies: int,
    total_words: int | None,
) -> DataFrame:
    """Return one row per source with its size, number of sampling units and target word count.

    Sources reach their ceiling in order of ceiling / weight. Assuming that all sources before a given one are capped
    gives a lower bound on the words per unit of weight, and the largest of these bounds is the true value.
    """
    sizes_df = units_df.groupBy("source").agg(
        *aliased_columns(source_size="sum(mass)", n_units="count(*)")
    )
    sources_df = stored(
        join_lookup(
            sizes_df,
            source_weights_df.filter("weight > 0 AND NOT isnan(weight)"),
            ["source"],
        ).withColumn("ceiling", F.col("source_size") * max_copies)
    )
    if total_words is None:
        total_words = sources_df.agg(F.sum("source_size")).first()[0] or 0
    totals_df = with_running_totals(
        sources_df.filter("weight IS NOT NULL"),
        [],
        ["ceiling / weight DESC", "source"],
        running={"open_weight": "weight", "open_ceiling": "ceiling"},
        totals={"all_ceilings": "ceiling"},
    )
    words_per_weight = (
        totals_df.selectExpr(
            f"max(({total_words} - all_ceilings + open_ceiling) / open_weight)"
        ).first()[0]
        or 0.0
    )
    target = F.least(
        F.coalesce("weight", F.lit(0.0)) * words_per_weight,
        F.col("ceiling").cast("double"),
    )
    return sources_df.select("source", "source_size", "n_units", target.alias("target"))


def _round_by_tree(pending_df: DataFrame, cell_size: int) -> DataFrame:
    """Round each ``fraction`` and add it to ``copies``, one tree level at a time."""
    rounded_dfs = []
    while not rounded_dfs or not pending_df.isEmpty():
        cell_key = fingerprint(
            "source", F.expr("pmod(xxhash64(key, n_cells), n_cells)")
        )
        cells_df = (
            pending_df.withColumn("cell", cell_key)
            .repartition("cell")
            .sortWithinPartitions("cell", "key")
        )
        level_df = stored(
            map_batches(cells_df, _round_cells, cells_df.schema).drop("cell")
        )
        rounded_dfs.append(level_df.filter("fraction = 0"))
        pending_df = level_df.filter("fraction > 0").withColumn(
            "n_cells", F.ceil(F.col("n_cells") / cell_size)
        )
    return union_all(*rounded_dfs)


def _round_cells(batches: Batches) -> Batches:
    for cell_batches in groups(batches, "cell"):
        cell = pa.concat_batches(list(cell_batches))
        n_cells = cell["n_cells"][0].as_py()
        rng = np.random.default_rng([n_cells, *cell["key"][0].as_py()])
        fractions = pivotal_round(
            cell["fraction"].to_numpy(), cell["mass"].to_numpy(), rng
        )
        extra_copies = (
            np.floor(fractions + 0.5) if n_cells == 1 else np.floor(fractions)
        )
        rounded = {
            "copies": cell["copies"].to_numpy() + extra_copies.astype(np.int64),
            "fraction": (
                (fractions - extra_copies) if n_cells > 1 else np.zeros(len(cell))
            ),
        }
        yield pa.record_batch(
            {name: rounded.get(name, cell[name]) for name in cell.schema.names}
        )
