"""Assign each row of the open deals export to exactly one route: a model, gated (inactive owner) or rejected.

All routes share one table, so the wide export is scanned once and each consumer reads only its own partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.columns import MODELS
from funnelcast.functions.sql import quote, quote_all
from funnelcast.operators.cleaning import prepare_open_deals
from funnelcast.settings import Snapshots
from funnelcast.sources.schemas import Schema, identifier

GATED, REJECTED = "gated", "rejected"
ROUTES = (*MODELS, GATED, REJECTED)


def with_routes(
    validated_df: DataFrame, snapshots: Snapshots, custom_schema: Schema | None = None
) -> DataFrame:
    """Apply ``prepare_open_deals`` to rows that may have a ``rejection_reason``, and add a ``route`` column.

    Rejected rows have no model and retain their raw values, because cleaning would mask the invalid data.
    """
    raw_record_expr = f"IF(rejection_reason IS NULL, NULL, struct({', '.join(map(identifier, validated_df.columns))}))"
    deals_df = prepare_open_deals(
        validated_df.selectExpr(
            "* EXCEPT (rejection_reason)", f"{raw_record_expr} AS _rejected"
        ),
        snapshots,
        custom_schema,
    )
    route_expr = f"IF(_rejected IS NULL, coalesce(model_name, {quote(GATED)}), {quote(REJECTED)})"
    return deals_df.withColumns(
        {
            "route": F.expr(route_expr),
            "model_name": F.expr("IF(_rejected IS NULL, model_name, NULL)"),
        }
    )


def count_by_route(routed_df: DataFrame) -> dict[str, int]:
    """Count rows per route in the stored table without reading any data columns.

    An ``Observation`` on the write would avoid this small job, but in Spark 4.1 using one makes the session
    unserialisable, and any logistic regression fitted later in that session then fails to score.
    """
    return dict.fromkeys(ROUTES, 0) | dict(routed_df.groupBy("route").count().collect())


def get_scored_deals(routed_df: DataFrame) -> DataFrame:
    """Return the deals routed to a model."""
    return routed_df.filter(f"route IN ({quote_all(MODELS)})").drop(
        "route", "_rejected"
    )


def get_gated_deals(routed_df: DataFrame) -> DataFrame:
    """Return the valid deals whose owner is no longer active."""
    return routed_df.filter(f"route = {quote(GATED)}")


def get_rejected_rows(routed_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and rejection reasons."""
    return routed_df.filter(f"route = {quote(REJECTED)}").select("_rejected.*")
