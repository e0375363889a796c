"""Pivot-based partitioning of unit vectors into blocks, with lossless pruning of blocks that cannot hold a match.

A vector's *region* is defined by its nearest pivot and its *shell*, the bucket of its angle to that pivot. Shells
keep outliers from widening the region of a tight cluster. Regions are ordered by shell, with neighbouring pivots
adjacent, and that ordering is split into equal-sized blocks regardless of region size.

Suppose two vectors at most t apart lie at angles a and b from their pivots, which are g apart. By the triangle
inequality ``g <= a + b + t``, and since each pivot is the nearest, ``|a - b| <= t``. If the observed angles of two
regions admit no such a and b, there is no match between them. Pivots therefore affect only performance, not results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.llm.quantised import MAX_PRODUCTS_PER_STRIP, l2_normalise
from tabloop.operators.arrow import lists_to_matrix
from tabloop.operators.joins import LookupTable

MAX_PIVOTS = 1_024
SAMPLES_PER_PIVOT = 8
MAX_SAMPLE_ELEMENTS = 2**23
KMEANS_ITERATIONS = 3
N_SHELLS, SHELL_ANGLE = 6, math.radians(10)
# Tolerance for rounding error in the angles; arccos loses half the significant digits of a cosine near 1.
ANGLE_TOLERANCE = 1e-5

_ROUTES_SCHEMA = "cell long, region long, size long, start long, width long, n_blocks long, low array<long>, high array<long>"


def _find_nearest_pivots(unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        unit_vectors, len(unit_vectors) * len(pivots) // MAX_PRODUCTS_PER_STRIP + 1
    )
    return np.concatenate([(batch @ pivots.T).argmax(axis=1) for batch in batches])


def _fit_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run a few iterations of spherical k-means with k-means++ initialisation."""
    rng = np.random.default_rng(0)
    seed_idx = []
    distances = np.full(len(sample), 2.0)
    for _ in range(n_clusters):
        seed_idx.append((distances / rng.exponential(size=len(sample))).argmax())
        distances = np.minimum(distances, 1 - sample @ sample[seed_idx[-1]])
    centroids = sample[seed_idx]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_pivots(sample, centroids), sample)
        centroids = l2_normalise(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids


def _order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Order the pivots greedily so that each is followed by its nearest unvisited neighbour."""
    order = [0]
    is_unvisited = np.ones(len(pivots), bool)
    while len(order) < len(pivots):
        is_unvisited[order[-1]] = False
        order.append(
            np.where(is_unvisited, pivots @ pivots[order[-1]], -np.inf).argmax()
        )
    return pivots[order]


def choose_pivots(vectors_df: DataFrame, max_pivots: int = MAX_PIVOTS) -> np.ndarray:
    """Fit pivots for the most common dimension in ``vector``, whose values must be distinct and valid.

    The sample has ``SAMPLES_PER_PIVOT`` vectors per pivot and at most ``MAX_SAMPLE_ELEMENTS`` elements in total.
    """
    most_common = (
        vectors_df.groupBy(F.size("vector")).count().orderBy(F.desc("count")).first()
    )
    dimension, n_vectors = most_common or (1, 1)
    sample_size = max(
        min(max_pivots * SAMPLES_PER_PIVOT, MAX_SAMPLE_ELEMENTS // dimension), 1
    )
    sample_df = vectors_df.where(
        f"size(vector) = {dimension} and pmod(xxhash64(vector), {n_vectors}) < {sample_size}"
    )
    sample = lists_to_matrix(
        sample_df.select("vector").limit(sample_size).toArrow()["vector"], dimension
    )
    if not len(sample):
        return np.eye(1, dimension)
    return _order_by_nearest_neighbour(
        _fit_centroids(l2_normalise(sample), math.ceil(len(sample) / SAMPLES_PER_PIVOT))
    )


def assign_regions(
    unit_vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's region and angle to its pivot. On a dimension mismatch, all vectors go to region 0."""
    if unit_vectors.shape[1] != pivots.shape[1]:
        return np.zeros(len(unit_vectors), np.int64), np.zeros(len(unit_vectors))
    nearest = _find_nearest_pivots(unit_vectors, pivots)
    angles = np.arccos(np.einsum("ij,ij->i", unit_vectors, pivots[nearest]).clip(-1, 1))
    shells = np.minimum(angles // SHELL_ANGLE, N_SHELLS - 1).astype(np.int64)
    return shells * len(pivots) + nearest, angles


def candidate_region_mask(
    query_idx: int,
    pivot_distances: np.ndarray,
    min_angles: np.ndarray,
    max_angles: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the regions that may hold a match for a vector in region ``query_idx``, itself included.

    Each region's vectors lie between ``min_angles`` and ``max_angles`` from its pivot. ``pivot_distances``
    holds the angle from each region's pivot to the query region's pivot.
    """
    radius = math.acos(threshold) + ANGLE_TOLERANCE
    query_max = np.minimum(max_angles[query_idx], max_angles + radius)
    other_max = np.minimum(max_angles, max_angles[query_idx] + radius)
    return (
        (min_angles[query_idx] <= query_max)
        & (min_angles <= other_max)
        & (pivot_distances <= query_max + other_max + radius)
    )


def _build_cell_routes(
    regions: pa.Table, pivots: np.ndarray, threshold: float, block_rows: int
) -> pa.Table:
    regions = regions.sort_by("region")
    region_ids, sizes, min_angles, max_angles = (
        regions[name].to_numpy() for name in ("region", "size", "inner", "outer")
    )
    ends = sizes.cumsum()
    block_size = math.ceil(ends[-1] / math.ceil(ends[-1] / block_rows))
    first_blocks = (ends - sizes) // block_size
    last_blocks = (ends - 1) // block_size
    lows = [[0]] * len(sizes)
    highs = [[0]] * len(sizes)
    if last_blocks[-1]:
        used_pivots, pivot_idx = np.unique(
            region_ids % len(pivots), return_inverse=True
        )
        pivot_distances = np.arccos(
            (pivots[used_pivots] @ pivots[used_pivots].T).clip(-1, 1)
        )
        for i in range(len(sizes)):
            is_candidate = candidate_region_mask(
                i,
                pivot_distances[pivot_idx[i], pivot_idx],
                min_angles,
                max_angles,
                threshold,
            )
            low = first_blocks[is_candidate]
            high = last_blocks[is_candidate]
            is_gap = low[1:] > high[:-1] + 1
            lows[i], highs[i] = (
                low[np.append(True, is_gap)],
                high[np.append(is_gap, True)],
            )
    layout_cols = {
        "start": ends - sizes,
        "width": np.full_like(ends, block_size),
        "n_blocks": np.full_like(ends, last_blocks[-1] + 1),
    }
    passthrough_cols = {name: regions[name] for name in ("cell", "region", "size")}
    return pa.table(passthrough_cols | layout_cols | {"low": lows, "high": highs})


class RoutingTable:
    """Maps each region in ``assigned_df`` to its blocks and the block ranges its vectors must be compared with.

    Input rows have a ``cell``, a ``node``, and the ``region`` and ``angle`` from ``assign_regions``. Only each
    region's size and angle range are aggregated, and a cell has at most ``N_SHELLS`` regions per pivot.
    """

    def __init__(
        self,
        assigned_df: DataFrame,
        pivots: np.ndarray,
        threshold: float,
        block_rows: int,
    ):
        region_stats = (
            F.count("*").alias("size"),
            F.min("angle").alias("inner"),
            F.max("angle").alias("outer"),
        )
        by_cell = (
            assigned_df.groupBy("cell", "region").agg(*region_stats).groupBy("cell")
        )
        routes_df = by_cell.applyInArrow(
            lambda regions: _build_cell_routes(regions, pivots, threshold, block_rows),
            _ROUTES_SCHEMA,
        )
        self._located = assigned_df
        self._routes = LookupTable.of(routes_df)

    def pruned_share(self) -> float:
        """Return the fraction of replication avoided, compared with sending every vector to every block in its cell."""
        n_candidate_blocks = "aggregate(zip_with(low, high, (a, b) -> b - a + 1), 0d, (total, n) -> total + n)"
        return self._routes.frame.selectExpr(
            f"nvl(1 - sum(size * {n_candidate_blocks}) / sum(1d * size * n_blocks), 0)"
        ).first()[0]

    def tiles(self) -> DataFrame:
        """Add each row's ``block`` and replicate it to every (``tile_row``, ``tile_column``) that may hold a match."""
        columns = self._located.drop("region", "angle").columns
        ranges_df = self._routes.join(
            self._located, ["cell", "region"], "inner"
        ).selectExpr(
            *columns,
            "(start + pmod(xxhash64(node), size)) div width as block",
            "inline(arrays_zip(low, high))",
        )
        block_pairs_df = ranges_df.selectExpr(
            *columns, "block", "explode(sequence(low, high)) as other"
        )
        return block_pairs_df.selectExpr(
            *columns,
            "block",
            "least(block, other) tile_row",
            "greatest(block, other) tile_column",
        )
