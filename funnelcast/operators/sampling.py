"""Estimate feature importance from a simple random sample of deals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelcast.functions.sql import case_by_model, aliased_columns, quote
from funnelcast.models.bundle import ModelBundles
from funnelcast.operators.explanations import aggregate_attributions
from funnelcast.runtime import checkpoint, run_concurrently, map_concurrently


def sample_deals(
    df: DataFrame, models: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` deals per model without replacement, returning their rows and the model's ``n_deals``.

    Deals with the lowest seeded hashes are selected, so the sample is independent of row order. Only the
    hashes are sorted; the wide rows are then filtered using the highest sampled hash as a cutoff.
    """
    hash_expr = f"xxhash64('sample', {seed}L, opportunity_id)"
    hashes_df = checkpoint(
        df.filter("snapshot_age_days = 0").selectExpr(
            "model_name", f"{hash_expr} AS draw"
        )
    )

    def get_hash_cutoff(model: str) -> int | None:
        lowest_hashes_df = (
            hashes_df.filter(f"model_name = {quote(model)}")
            .orderBy("draw")
            .limit(sample_size)
        )
        return lowest_hashes_df.selectExpr("max(draw)").first()[0]

    deal_counts, cutoffs = run_concurrently(
        lambda: dict(hashes_df.groupBy("model_name").count().collect()),
        lambda: map_concurrently(models, get_hash_cutoff),
    )
    # The first predicate depends only on the id, so Spark pushes it down ahead of deal cleaning and expansion.
    max_cutoff = max((cutoffs[model] for model in deal_counts), default=0)
    sampled_df = df.filter(
        f"{hash_expr} <= {max_cutoff}L AND {hash_expr} <= {case_by_model({model: f'{cutoffs[model]}L' for model in deal_counts})}"
    )
    return sampled_df.selectExpr(
        "*",
        f"bigint({case_by_model({model: f'{n}L' for model, n in deal_counts.items()})}) AS n_deals",
    )


def estimate_importance(explained_df: DataFrame, bundles: ModelBundles) -> DataFrame:
    """Estimate each feature's mean absolute attribution and its standard error with finite population correction."""
    standard_error_expr = "stddev(absolute) * sqrt((1 - count(*) / n_deals) / count(*))"
    return (
        aggregate_attributions(
            explained_df, bundles, ["absolute"], ["n_deals", "opportunity_id"]
        )
        .groupBy("model_name", "feature", "n_deals")
        .agg(
            *aliased_columns(
                sampled_deals="count(*)",
                mean_abs_shap="avg(absolute)",
                standard_error=f"IF(count(*) = n_deals, 0D, {standard_error_expr})",
            )
        )
    )
