"""Connected components using a distributed, join-based union-find.

Each iteration makes every node's smallest neighbour its parent, applies path halving to the resulting forest
and moves the remaining edges to their endpoints' parents (Liu and Tarjan, 2019). The iteration count is
logarithmic in component size rather than proportional to diameter, so long chains converge quickly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tabloop.operators.frames import checkpoint, checkpoint_as_table, scratch_tables
from tabloop.operators.joins import LookupTable, with_group_aggregates


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.where("src != dst").selectExpr(
        "greatest(src, dst) as node", "least(src, dst) as other"
    )


def _shortcut_edges(
    edges: DataFrame, parents: LookupTable, observation: Observation
) -> DataFrame:
    """Redirect each node's parent edge to its grandparent, and move all other edges to their endpoints' parents."""
    edges = parents.join(edges, ["node"], "inner")
    edges = parents.narrowed(lambda df: df.toDF("other", "above")).join(
        edges, ["other"]
    )
    edges = edges.observe(
        observation, F.expr("count_if(other != parent or above is not null) as moved")
    )
    return _orient_edges(
        edges.selectExpr(
            "if(other = parent, node, parent) as src", "coalesce(above, other) as dst"
        )
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node reachable over the undirected ``src``-``dst`` edges.

    Node IDs can be of any orderable type. Root nodes have no row of their own in the result.
    """
    with scratch_tables(edges.sparkSession) as materialize:
        oriented_edges = materialize(_orient_edges(edges))
        while True:
            parents = LookupTable.stored(
                materialize(
                    oriented_edges.groupBy("node").agg(F.min("other").alias("parent"))
                )
            )
            observation = Observation()
            oriented_edges = materialize(
                _shortcut_edges(oriented_edges, parents, observation)
            )
            if not observation.get.get("moved"):
                return checkpoint_as_table(parents.frame.toDF("node", "root"))


def connected_components(
    nodes: DataFrame, edges: DataFrame, graph_col: str, key_col: str
) -> DataFrame:
    """Add ``component``, the smallest ``key_col`` value reachable over the undirected ``src``-``dst`` edges.

    Each value of ``graph_col`` identifies a separate graph.
    """
    endpoints = (
        F.struct(F.col(graph_col).alias("graph"), F.col(endpoint).alias("key")).alias(
            endpoint
        )
        for endpoint in ("src", "dst")
    )
    roots = (
        find_roots(edges.select(*endpoints))
        .select("node.graph", "node.key", "root.key")
        .toDF(graph_col, key_col, "component")
    )
    return nodes.join(roots, [graph_col, key_col], "left").withColumn(
        "component", F.coalesce("component", key_col)
    )


def mark_main_component(nodes: DataFrame, graph_col: str) -> DataFrame:
    """Add ``component_size`` and flag each graph's largest component as ``is_main``, breaking ties by lowest ID."""
    nodes = checkpoint(nodes)
    sizes = checkpoint(
        nodes.groupBy(graph_col, "component").agg(F.count("*").alias("component_size"))
    )
    largest_component = F.min(F.struct(-F.col("component_size"), "component"))[
        "component"
    ].alias("main")
    sizes = with_group_aggregates(sizes, [graph_col], largest_component).withColumn(
        "is_main", F.expr("component = main")
    )
    return LookupTable.of(sizes.drop("main")).join(nodes, [graph_col, "component"])


def node_degrees(
    edges: DataFrame, group_keys: Sequence[str], key_col: str
) -> DataFrame:
    """Return the degree (``n_links``) of every node with at least one edge."""
    endpoints = edges.select(
        *group_keys, F.explode(F.array("src", "dst")).alias(key_col)
    )
    return endpoints.groupBy(*group_keys, key_col).agg(
        F.count("*").cast("int").alias("n_links")
    )
