"""Export a model's trees as tables for inspection and for scoring in other systems."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.ml.ensemble import Binning, Split, Tree, moves_to_new_leaf
from tabloop.ml.trees import TreeModel

_NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "column_name": pa.string(),
        "threshold": pa.float64(),
    }
    | {"left_values": pa.list_(pa.int32()), "missing_left": pa.bool_()}
    | {
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "n_rows": pa.int64(),
        "leaf_value": pa.float64(),
    }
)


def split_gains(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return the feature index (``slot``) and ``gain`` of every split."""
    records = [
        {"slot": split.feature, "gain": split.gain}
        for tree in model.trees.ensemble.trees
        for split in tree.splits
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            records, pa.schema({"slot": pa.int32(), "gain": pa.float64()})
        )
    )


def _describe_split_condition(split: Split, binning: Binning) -> dict:
    """Return the condition that sends rows to the left child.

    A category's level is its code plus one; level 0 represents a missing value.
    """
    edges = binning.edges[split.feature]
    if split.cut is not None:
        return {"threshold": edges[split.cut], "missing_left": not split.moves[0]}
    levels = np.union1d(edges, [0.0])
    left_levels = levels[
        ~moves_to_new_leaf(
            binning.bins_of(split.feature, levels), split.moves, split.cut
        )
    ].astype(np.int32)
    return {
        "left_values": left_levels[left_levels > 0] - 1,
        "missing_left": 0 in left_levels,
    }


def _nodes(
    tree: Tree, binning: Binning, feature_names: tuple[str, ...]
) -> Iterator[dict]:
    nodes, leaf_to_node = [{}], [0]
    for split in tree.splits:
        children = {"left_node": len(nodes), "right_node": len(nodes) + 1}
        nodes[leaf_to_node[split.leaf]] = (
            _describe_split_condition(split, binning)
            | children
            | {"column_name": feature_names[split.feature]}
        )
        leaf_to_node[split.leaf] = len(nodes)
        leaf_to_node.append(len(nodes) + 1)
        nodes += [{}, {}]
    for node_id, value, n_rows in zip(leaf_to_node, tree.values, tree.n_rows):
        nodes[node_id] = {"leaf_value": value, "n_rows": n_rows}
    for node in reversed(nodes):
        if "left_node" in node:
            node["n_rows"] = (
                nodes[node["left_node"]]["n_rows"] + nodes[node["right_node"]]["n_rows"]
            )
    return (node | {"node": node_id} for node_id, node in enumerate(nodes))


def build_node_table(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return one row per ``tree`` and ``node`` (both zero-based) of a boosted model.

    ``n_rows`` is the node's training row count. An input row goes to ``left_node`` if its ``column_name`` value is
    at most ``threshold``, is in ``left_values``, or is missing and ``missing_left`` is true; otherwise it goes to
    ``right_node``. The ``leaf_value`` it reaches is added to its margin. In multiclass models, trees are assigned
    to classes round-robin.
    """
    ensemble = model.trees.ensemble
    feature_names = model.signature.features.names
    if ensemble.is_forest:
        raise ValueError("only boosted trees have one value per leaf")
    nodes_by_tree = enumerate(
        _nodes(tree, ensemble.binning, feature_names) for tree in ensemble.trees
    )
    records = [
        node | {"tree": tree_id}
        for tree_id, tree_nodes in nodes_by_tree
        for node in tree_nodes
    ]
    nodes = spark.createDataFrame(pa.Table.from_pylist(records, _NODE_SCHEMA))
    codes = nodes.select(
        "tree", "node", "column_name", F.explode("left_values").alias("code")
    )
    decoded = model.signature.dictionary.lookup.join(
        codes, ["column_name", "code"], "inner"
    )
    decoded = decoded.groupBy("tree", "node").agg(
        F.sort_array(F.collect_list("category")).alias("categories")
    )
    left_values = F.expr("if(left_values is null, null, nvl(categories, array()))")
    return (
        nodes.join(decoded, ["tree", "node"], "left")
        .withColumn("left_values", left_values)
        .select(*_NODE_SCHEMA.names)
    )
