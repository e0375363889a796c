"""Cluster batches into communities whose rows appear to come from the same distribution.

With connected components, a single edge merges two groups. A small batch is statistically indistinguishable from
any other, so it would connect them all. Here, each edge runs from a node to a whole community. The edge is pruned
if any column differs significantly from the community's pooled rows, and is otherwise weighted by the log posterior
of that community given the node's rows. A small batch can therefore join a group, but cannot merge two.

As in the Louvain method (Blondel et al., 2008), nodes move along their highest-weight edge until convergence, and
the communities become the nodes of the next level. Each level sorts the nodes by a random projection and clusters
tiles of adjacent nodes in parallel. Only batch profiles are shuffled, and node pairs are never enumerated.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloop.functions.columns import finite_or_null, literal_array, quoted
from tabloop.operators.arrow import matrix_to_lists, lists_to_matrix
from tabloop.operators.frames import checkpoint_as_table, scratch_tables
from tabloop.operators.joins import LookupTable
from tabloop.operators.ordering import positions
from tabloop.operators.sampling import SEED
from tabloop.problems import Features

# A column's bins are its deciles or ten most frequent categories, plus one for other categories and one for nulls.
N_VALUE_BINS = 10
N_TOTAL_BINS = N_VALUE_BINS + 2
# Values this close to zero are treated as serialisation noise.
EPSILON = 1e-6
NODES_PER_TILE = 512
MAX_ITERATIONS = 20
MAX_STALLED_LEVELS = 3
# A column differs if its G statistic is over SIGNIFICANCE standard deviations too high, allowing TOLERANCE per row.
SIGNIFICANCE = 4.5
TOLERANCE = 0.03
# Batches with at least this many values in a column never share a community if their ranges do not overlap.
MIN_RANGE_VALUES = 100


def _bucketize_features(
    df: DataFrame, features: Features, graph_col: str, key_col: str
) -> DataFrame:
    """Unpivot to one row per value, with its feature index (``slot``) and ``bucket``.

    The bucket is a hash for categorical values, and a log-scale bucket about 2% wide for numeric values.
    """

    def feature_struct(slot: int, name: str) -> str:
        if name in features.categories:
            return f"struct({slot}, double(null), if({quoted(name)} is null, null, xxhash64({quoted(name)})))"
        return f"struct({slot}, {finite_or_null(name)}, bigint(null))"

    unpivot_expr = f"inline(array({', '.join(map(feature_struct, count(), features.names))})) as (slot, value, hash)"
    log_bucket = f"bigint(signum(value) * rint(32 * (log2(greatest(abs(value), {EPSILON})) - log2({EPSILON}))))"
    values_df = df.selectExpr(
        f"{quoted(graph_col)} as graph", f"{quoted(key_col)} as node", unpivot_expr
    )
    return values_df.withColumn("bucket", F.expr(f"nvl(hash, {log_bucket})"))


def _build_node_profiles(values_df: DataFrame, features: Features) -> DataFrame:
    """Return each node's ``counts`` by column and bin, and the ``lows`` and ``highs`` of its numeric columns.

    The range is unbounded for columns with fewer than ``MIN_RANGE_VALUES`` numeric values.
    """
    feature_window = Window.partitionBy("graph", "slot")
    with scratch_tables(values_df.sparkSession) as materialise:
        buckets = materialise(
            values_df.dropna(subset="bucket").groupBy("graph", "slot", "bucket").count()
        )
        is_category = F.col("slot").isin(
            list(map(features.names.index, features.categories))
        )
        midrank = (
            F.sum("count").over(feature_window.orderBy("bucket")) - F.col("count") / 2
        )
        decile = F.floor(N_VALUE_BINS * midrank / F.sum("count").over(feature_window))
        rank = F.row_number().over(feature_window.orderBy(F.desc("count"), "bucket"))
        deciles = buckets.where(~is_category).withColumn("cell", decile)
        ranked = buckets.where(is_category).withColumn("rank", rank)
        top_categories = (
            ranked.where(F.col("rank") <= N_VALUE_BINS)
            .withColumn("cell", F.col("rank") - 1)
            .drop("rank")
        )
        bin_lookup = LookupTable.of(deciles.unionByName(top_categories).drop("count"))

    bin_index = F.expr(
        f"int(slot * {N_TOTAL_BINS} + if(bucket is null, {N_TOTAL_BINS - 1}, nvl(cell, {N_VALUE_BINS}))) as place"
    )
    agg_exprs = (
        "count(*) as n",
        "count(value) as n_values",
        "min(value) as low",
        "max(value) as high",
    )
    by_bin = bin_lookup.join(values_df, ["graph", "slot", "bucket"]).groupBy(
        "graph", "node", "slot", bin_index
    )
    column_stats = (
        by_bin.agg(*map(F.expr, agg_exprs))
        .groupBy("graph", "node", "slot")
        .agg(
            F.expr("map_from_entries(collect_list((place, n))) as counts"),
            F.expr(
                f"if(sum(n_values) >= {MIN_RANGE_VALUES}, min(low), double('-inf')) as low"
            ),
            F.expr(
                f"if(sum(n_values) >= {MIN_RANGE_VALUES}, max(high), double('inf')) as high"
            ),
        )
    )
    dense_counts = f"array({', '.join(f'nvl(counts[slot * {N_TOTAL_BINS} + {i}], 0)' for i in range(N_TOTAL_BINS))}) as counts"
    nodes = column_stats.groupBy("graph", "node").agg(
        F.expr(f"sort_array(collect_list((slot, {dense_counts}, low, high))) as own")
    )
    return nodes.selectExpr(
        "graph",
        "node",
        "flatten(own.counts) as counts",
        "own.low as lows",
        "own.high as highs",
    )


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    return (
        counts * np.log(np.maximum(counts, 1) / counts.sum(axis=-1, keepdims=True))
    ).sum(axis=-1)


def compute_edge_weights(
    node_counts: np.ndarray, community_counts: np.ndarray
) -> np.ndarray:
    """Return a node's log posterior for each community, or -inf if they differ. Counts are by column and bin."""
    combined = community_counts + node_counts
    n_rows = node_counts[0].sum()
    sizes = community_counts[:, 0].sum(axis=1)
    g_statistics = 2 * (
        _log_likelihood(node_counts)
        + _log_likelihood(community_counts)
        - _log_likelihood(combined)
    )
    # Wilson-Hilferty approximation of the chi-squared quantile.
    dof = np.maximum(np.count_nonzero(combined, axis=2) - 1, 1)
    critical_values = (
        dof * (1 - 2 / (9 * dof) + SIGNIFICANCE * np.sqrt(2 / (9 * dof))) ** 3
    )
    is_pruned = (g_statistics - critical_values).max(
        axis=1
    ) > TOLERANCE * n_rows * sizes / (n_rows + sizes)
    log_likelihood = (
        node_counts
        * np.log((community_counts + 0.5) / (sizes[:, None, None] + N_TOTAL_BINS / 2))
    ).sum(axis=(1, 2))
    return np.where(is_pruned, -np.inf, log_likelihood + np.log(sizes))


def _aggregate_community_profiles(
    labels: np.ndarray, *profiles: np.ndarray
) -> list[np.ndarray]:
    """Return each community's summed counts and the intersection of its members' ranges."""
    order = labels.argsort(kind="stable")
    offsets = np.flatnonzero(np.diff(labels[order], prepend=-1))
    return [
        ufunc.reduceat(values[order], offsets)
        for ufunc, values in zip((np.add, np.maximum, np.minimum), profiles)
    ]


def assign_communities(
    counts: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return a zero-based community label for each node in a tile. The largest nodes are assigned first."""
    labels, community_counts = np.full(len(counts), -1), np.zeros_like(counts)
    lower_bounds = np.full_like(lows, -np.inf)
    upper_bounds = np.full_like(highs, np.inf)

    def move_node(node: int, label: int) -> None:
        affected, labels[node] = max(labels[node], label), label
        community_counts[affected] += counts[node] if label >= 0 else -counts[node]
        lower_bounds[affected] = lows[labels == affected].max(axis=0, initial=-np.inf)
        upper_bounds[affected] = highs[labels == affected].min(axis=0, initial=np.inf)

    for _ in range(MAX_ITERATIONS):
        previous_labels = labels.copy()
        for node in np.argsort(-counts[:, 0].sum(axis=1), kind="stable"):
            if (old_label := labels[node]) >= 0:
                move_node(node, -1)
            is_used = community_counts[:, 0].any(axis=1)
            candidates = np.flatnonzero(
                is_used
                & ((lower_bounds <= highs[node]) & (lows[node] <= upper_bounds)).all(
                    axis=1
                )
            )
            weights = compute_edge_weights(counts[node], community_counts[candidates])
            singleton_label = (
                old_label
                if old_label >= 0 and not is_used[old_label]
                else is_used.argmin()
            )
            move_node(
                node,
                (
                    candidates[weights.argmax()]
                    if np.isfinite(weights).any()
                    else singleton_label
                ),
            )
        if (labels == previous_labels).all():
            break
    unique_labels, labels = np.unique(labels, return_inverse=True)
    return (
        labels
        if len(unique_labels) == len(labels)
        else assign_communities(
            *_aggregate_community_profiles(labels, counts, lows, highs)
        )[labels]
    )


def _cluster_tile(nodes: pa.Table) -> pa.Table:
    """Cluster a tile and return one node per community, identified by the smallest ID in its ``members``."""
    nodes, n_features = nodes.sort_by("node"), len(nodes["lows"][0])
    counts = lists_to_matrix(nodes["counts"], n_features * N_TOTAL_BINS).reshape(
        -1, n_features, N_TOTAL_BINS
    )
    profiles = (
        counts,
        lists_to_matrix(nodes["lows"], n_features),
        lists_to_matrix(nodes["highs"], n_features),
    )
    labels = assign_communities(*profiles)
    offsets = np.append(0, np.bincount(labels).cumsum())
    members = pa.ListArray.from_arrays(
        offsets, nodes["node"].take(labels.argsort(kind="stable")).combine_chunks()
    )
    pooled = (
        matrix_to_lists(values.reshape(len(members), -1))
        for values in _aggregate_community_profiles(labels, *profiles)
    )
    id_columns = {
        "graph": nodes["graph"][: len(members)],
        "node": pc.list_element(members, 0),
    }
    return pa.table(
        id_columns | dict(zip(("counts", "lows", "highs"), pooled), members=members)
    )


def find_communities(
    df: DataFrame,
    features: Features,
    graph_col: str,
    key_col: str,
    nodes_per_tile: int = NODES_PER_TILE,
    seed: int = SEED,
) -> DataFrame:
    """Return ``n_rows`` and ``community`` (the smallest batch ID in the group) for each batch ID in ``key_col``.

    Each value of ``graph_col`` is clustered independently. Iteration stops once every graph has been clustered in
    a single tile, or after ``MAX_STALLED_LEVELS`` consecutive random projections merge no nodes.
    """
    with scratch_tables(df.sparkSession) as materialise:
        nodes = materialise(
            _build_node_profiles(
                _bucketize_features(df, features, graph_col, key_col), features
            )
        )
        n_rows_expr = (
            f"aggregate(slice(counts, 1, {N_TOTAL_BINS}), 0L, (a, b) -> a + b)"
        )
        rng = np.random.default_rng(seed)
        batches, n_stalled = (
            nodes.selectExpr(
                "graph", "node as batch", f"{n_rows_expr} as n_rows", "node"
            ),
            0,
        )
        schema = nodes.withColumn("members", F.array("node")).schema.toNullable()
        while n_stalled < MAX_STALLED_LEVELS:
            direction = literal_array(
                rng.integers(-99, 100, len(features.names) * N_TOTAL_BINS).tolist()
            )
            projection = F.expr(
                f"aggregate(zip_with(counts, {direction}, (n, w) -> n * w), 0L, (a, b) -> a + b) / {n_rows_expr}"
            )
            ranked = positions(
                nodes.withColumn("along", projection), ["graph"], ["along", "node"]
            )
            tiles = ranked.withColumn("tile", F.expr(f"position div {nodes_per_tile}"))
            is_last_level = (
                nodes.groupBy("graph")
                .count()
                .where(F.col("count") > nodes_per_tile)
                .isEmpty()
            )
            clustered = materialise(
                tiles.groupBy("graph", "tile").applyInArrow(_cluster_tile, schema)
            )
            assignments = LookupTable.stored(
                clustered.selectExpr(
                    "graph", "explode(members) as node", "node as joined"
                )
            )
            batches = (
                assignments.join(batches, ["graph", "node"], "inner")
                .drop("node")
                .withColumnRenamed("joined", "node")
            )
            if is_last_level:
                break
            batches, nodes = materialise(batches), clustered.drop("members")
            n_stalled = (
                n_stalled + 1 if clustered.where("size(members) > 1").isEmpty() else 0
            )
        return checkpoint_as_table(
            batches.toDF(graph_col, key_col, "n_rows", "community")
        )
