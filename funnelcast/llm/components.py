"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min aggregation with a map-side combine and a join that Spark can split, so the edges of a
high-degree node never have to fit in one task. The number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.operators.joins import join_lookup
from funnelcast.runtime import stored


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    endpoints_df = pairs_df.toDF("a", "b").filter("a != b")
    edges = stored(
        endpoints_df.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges


def with_roots(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``key``, defaulting to the key itself."""
    joined_df = join_lookup(df, components_df.withColumnRenamed("node", "key"), ["key"])
    return joined_df.withColumn("root", F.coalesce("root", "key"))


def with_component_ids(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` among rows with connected keys. Null-key rows are singletons."""
    rooted_df = with_roots(df.filter("key IS NOT NULL"), components_df)
    min_ids_df = rooted_df.groupBy("root").agg(F.min("id").alias("component_id"))
    singletons_df = df.filter("key IS NULL").withColumn("component_id", F.col("id"))
    return (
        join_lookup(rooted_df, min_ids_df, ["root"])
        .drop("root")
        .unionByName(singletons_df)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = (
        edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    )
    return join_lookup(edges, min_neighbours_df, ["root"]).selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours_df = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined_df = join_lookup(edges, min_neighbours_df, ["node"])
    return joined_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    nodes_df = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        nodes_df.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )
