"""Target encoding: represent each value of a high-cardinality column by its smoothed win rate.

Rates are joined from a lookup table, so cardinality is unbounded and no value is dropped or merged. Deals used to
fit the encoding get out-of-fold rates to prevent target leakage; all other deals get rates computed from
all folds.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from funnelcast.columns import column_of, peer_count_column, rate_feature
from funnelcast.functions.numeric import double
from funnelcast.functions.sql import array_of, case_by_model, aliased_columns, quote
from funnelcast.models.bundle import Rates
from funnelcast.operators.joins import join_lookup
from funnelcast.operators.ordering import with_rank
from funnelcast.runtime import scratch_path, stored, union_all
from funnelcast.settings import TargetEncoding
from funnelcast.sources.schemas import require_columns

_ENCODING_SCHEMA = "value string, n_peers bigint, rate double"


class TargetEncodingFolds:
    """Assigns deals (one row each) to equal-sized folds by a seeded hash of their IDs."""

    def __init__(self, deals: DataFrame, encoding: TargetEncoding, seed: int) -> None:
        projected_df = deals.selectExpr(
            "opportunity_id", "label_won", *map(column_of, encoding.columns)
        )
        ranked_df = with_rank(
            projected_df,
            [f"xxhash64({seed}L, 'donor', opportunity_id)", "opportunity_id"],
            "_place",
        )
        self._deals = stored(
            ranked_df.selectExpr(
                *projected_df.columns,
                f"int((_place - 1) % {encoding.folds}) + 1 AS fold",
            )
        )
        self._folds = (
            self._deals.groupBy("fold")
            .agg(*aliased_columns(n="count(*)", won="sum(label_won)"))
            .collect()
        )
        self._encoding = encoding

    def rates(self, source: str) -> Rates:
        """Compute a column's smoothed win rates over all folds and write them to shared storage."""
        prior = self._prior()
        path = scratch_path(self._deals.sparkSession, "rates")
        rate_expr = self._smoothed("won", "n", double(prior))
        self._counts(source).selectExpr(
            "_value AS value", "n AS n_peers", f"{rate_expr} AS rate"
        ).write.parquet(path)
        return Rates(source, prior, path)

    def with_own_rates(self, df: DataFrame) -> DataFrame:
        """Add ``fold`` and each column's out-of-fold peer count and rate to rows of the deals used for fitting."""
        df = df.join(self._deals.select("opportunity_id", "fold"), "opportunity_id")
        priors = array_of(
            (double(self._prior(fold + 1)) for fold in range(self._encoding.folds)),
            "DOUBLE",
        )
        for source in self._encoding.columns:
            out_of_fold_exprs = (
                f"sum({name}) OVER (PARTITION BY _value) - {name} AS _{name}"
                for name in ("n", "won")
            )
            out_of_fold_df = self._counts(source, "fold").selectExpr(
                "_value", "fold", *out_of_fold_exprs
            )
            rate_expr = self._smoothed(
                "coalesce(_won, 0)", "coalesce(_n, 0)", f"element_at({priors}, fold)"
            )
            df = _join_encoding(df, out_of_fold_df, ["fold"], source, rate_expr).drop(
                "_won"
            )
        return df

    def _counts(self, source: str, *group_keys: str) -> DataFrame:
        non_null_df = _with_lookup_key(self._deals, source).filter("_value IS NOT NULL")
        return non_null_df.groupBy("_value", *group_keys).agg(
            *aliased_columns(n="count(*)", won="sum(label_won)")
        )

    def _prior(self, excluded_fold: int | None = None) -> float:
        folds = [stats for stats in self._folds if stats.fold != excluded_fold]
        return (
            sum(stats.won for stats in folds) / sum(stats.n for stats in folds)
            if folds
            else 0.5
        )

    def _smoothed(self, won: str, n: str, prior: str) -> str:
        weight = double(self._encoding.smoothing)
        return f"({won} + {weight} * {prior}) / ({n} + {weight})"


def with_target_encodings(
    df: DataFrame, rates_by_model: Mapping[str, Sequence[Rates]]
) -> DataFrame:
    """Add the peer count and rate for each target-encoded column, unless its rate column already exists.

    Each row uses the lookup tables for its ``model_name``. Null or unseen values get a peer count of 0 and the prior.
    """
    for source in dict.fromkeys(
        rates.source for model_rates in rates_by_model.values() for rates in model_rates
    ):
        if column_of(rate_feature(source)) not in df.columns:
            source_rates = {
                model: rates
                for model, model_rates in rates_by_model.items()
                for rates in model_rates
                if rates.source == source
            }
            lookup_dfs = (
                df.sparkSession.read.schema(_ENCODING_SCHEMA)
                .parquet(rates.path)
                .selectExpr(
                    f"{quote(model)} AS model_name",
                    "value AS _value",
                    "n_peers AS _n",
                    "rate AS _rate",
                )
                for model, rates in source_rates.items()
            )
            prior = case_by_model(
                {model: double(rates.prior) for model, rates in source_rates.items()}
            )
            df = _join_encoding(
                df,
                union_all(*lookup_dfs),
                ["model_name"],
                source,
                f"coalesce(_rate, {prior})",
            ).drop("_rate")
    return df


def _with_lookup_key(df: DataFrame, source: str) -> DataFrame:
    require_columns(df.columns, [column_of(source)], "the input of the models")
    return df.selectExpr("*", f"string({column_of(source)}) AS _value")


def _join_encoding(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    source: str,
    rate_expr: str,
) -> DataFrame:
    return join_lookup(
        _with_lookup_key(df, source), lookup_df, ["_value", *join_keys]
    ).selectExpr(
        "* EXCEPT (_value, _n)",
        f"coalesce(_n, 0) AS {peer_count_column(source)}",
        f"{rate_expr} AS {column_of(rate_feature(source))}",
    )
