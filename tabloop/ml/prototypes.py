"""k-prototypes (Huang, 1998): k-means for mixed numeric and categorical data.

The distance is the squared Euclidean distance plus ``gamma`` per mismatching category. A centroid holds
its cluster's numeric means and categorical modes. Each iteration is one pass over the distinct vectors, and
only the k centroids are collected to the driver.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import as_text, has_complete_features, quoted
from tabloop.ml.density_seeds import (
    aggregate_category_combinations,
    select_density_centroids,
)
from tabloop.ml.kmeans import MIN_POINTS_PER_TASK
from tabloop.operators.arrow import lists_to_matrix
from tabloop.operators.frames import checkpoint_and_coalesce, aggregate_per_column
from tabloop.operators.sampling import SEED, sample_rows
from tabloop.problems import Features
from tabloop.session import get_shuffle_partitions

log = logging.getLogger(__name__)

INIT_METHODS = ("random", "cao")
DEFAULT_N_CLUSTERS = 100
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 0.02
DISTANCES_PER_BLOCK = 50_000
# Conservative bound on a distance's floating-point error, relative to the terms it is summed from.
ROUNDING_TOLERANCE = 1e-12
_SUM_COLUMNS = ["cluster", "slot", "text", "amount"]


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids, with one row per cluster in ``means`` and ``modes``.

    Categories are compared by their 64-bit hashes.
    """

    means: np.ndarray
    modes: np.ndarray
    gamma: float

    def _points(
        self, numbers: pa.Array, hashes: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        return lists_to_matrix(numbers, self.means.shape[1]), lists_to_matrix(
            hashes, self.modes.shape[1]
        )

    def _blocks(
        self, numbers: pa.Array, hashes: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n_blocks = len(numbers) * len(self.means) // DISTANCES_PER_BLOCK + 1
        return zip(
            *(
                np.array_split(matrix, n_blocks)
                for matrix in self._points(numbers, hashes)
            )
        )

    def _search(
        self, numbers: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's nearest centroid, an upper bound on that distance, and a lower bound per centroid.

        With unscaled features, a matrix product loses too much precision to resolve near ties.
        It assigns the unambiguous rows, and distances for the rest are recomputed column by column.
        """
        penalties = np.zeros((len(numbers), len(self.means)))
        for values, modes in zip(hashes.T, self.modes.T):
            penalties += self.gamma * (values[:, None] != modes)
        terms = (
            penalties + (numbers**2).sum(axis=1)[:, None] + (self.means**2).sum(axis=1)
        )
        approx = terms - numbers @ (2 * self.means.T)
        error = ROUNDING_TOLERANCE * terms
        upper_bound = (approx + error).min(axis=1)
        lower_bounds = approx - error
        is_pruned = lower_bounds > upper_bound[:, None]
        nearest = approx.argmin(axis=1)
        is_ambiguous = (~is_pruned).sum(axis=1) > 1
        if is_ambiguous.any():
            exact = penalties[is_ambiguous]
            for values, means in zip(numbers[is_ambiguous].T, self.means.T):
                exact += (values[:, None] - means) ** 2
            nearest[is_ambiguous] = exact.argmin(axis=1)
        return nearest, upper_bound, lower_bounds

    def nearest(self, numbers: pa.Array, hashes: pa.Array) -> np.ndarray:
        """Return the index of each row's nearest centroid. Ties go to the lowest index."""
        return np.concatenate(
            [self._search(*block)[0] for block in self._blocks(numbers, hashes)]
        )

    def moves_since(
        self, previous: Self, numbers: pa.Array, hashes: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centroid and whether the assignment differs from that under ``previous``.

        The square root of the distance obeys the triangle inequality, so a row cannot have been reassigned if its
        centroid is closer than every other by more than their combined shift. Only the other rows are searched again.
        """
        n_changed = (self.modes != previous.modes).sum(axis=1)
        shifts = np.sqrt(
            ((self.means - previous.means) ** 2).sum(axis=1) + self.gamma * n_changed
        ) * (1 + ROUNDING_TOLERANCE)
        clusters, reassigned = [], []
        for block in self._blocks(numbers, hashes):
            nearest, upper_bound, lower_bounds = self._search(*block)
            is_pruned = (
                lower_bounds
                > ((np.sqrt(upper_bound) + shifts[nearest])[:, None] + shifts) ** 2
            )
            is_ambiguous, previous_nearest = (~is_pruned).sum(
                axis=1
            ) > 1, nearest.copy()
            previous_nearest[is_ambiguous] = previous._search(
                *(matrix[is_ambiguous] for matrix in block)
            )[0]
            clusters.append(nearest)
            reassigned.append(nearest != previous_nearest)
        return np.concatenate(clusters), np.concatenate(reassigned)

    def distance(
        self, numbers: pa.Array, hashes: pa.Array, cluster: np.ndarray
    ) -> np.ndarray:
        numbers, hashes = self._points(numbers, hashes)
        mismatches = (hashes != self.modes[cluster]).sum(axis=1)
        return ((numbers - self.means[cluster]) ** 2).sum(
            axis=1
        ) + self.gamma * mismatches


def _point_columns(features: Features) -> list[Column]:
    arrays = {
        "numbers": ("double", [quoted(name) for name in features.numeric]),
        "texts": ("string", [as_text(name) for name in features.categories]),
        "hashes": (
            "long",
            [f"xxhash64({as_text(name)})" for name in features.categories],
        ),
    }
    return [
        F.expr(f"cast(array({', '.join(items)}) as array<{dtype}>) as {name}")
        for name, (dtype, items) in arrays.items()
    ]


def _compute_block_sums(
    batch: pa.RecordBatch, cluster: np.ndarray, reassigned: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a batch's partial aggregates by cluster, ``slot`` and ``text``.

    Slots 0 to 2 count the distinct vectors, reassigned vectors and rows; higher slots sum each numeric feature.
    Negative slots, one per categorical column, hold the row count of each value.
    """
    row_counts = batch["copies"].to_numpy()
    numbers = batch["numbers"].flatten().to_numpy().reshape(len(row_counts), -1)
    slot_weights = [
        np.ones(len(row_counts)),
        reassigned,
        row_counts,
        *(numbers.T * row_counts),
    ]
    sums = np.array([np.bincount(cluster, weights) for weights in slot_weights])
    slots, clusters = np.indices(sums.shape).reshape(2, -1)
    yield pa.record_batch(
        [clusters, slots, pa.nulls(sums.size, pa.string()), sums.ravel()], _SUM_COLUMNS
    )
    for index in range(len(batch["texts"][0])):
        values = pa.table(
            {
                "cluster": cluster,
                "text": pc.list_element(batch["texts"], index),
                "n": row_counts * 1.0,
            }
        )
        for counts in (
            values.group_by(["cluster", "text"], use_threads=False)
            .aggregate([("n", "sum")])
            .to_batches()
        ):
            slot = np.full(len(counts), ~index)
            yield pa.record_batch(
                [counts["cluster"], slot, counts["text"], counts["n_sum"]], _SUM_COLUMNS
            )


def _update_centroids(
    vectors_df: DataFrame, centroids: Centroids, previous: Centroids | None
) -> tuple[Centroids, float]:
    """Run one iteration and return the updated centroids and the fraction of vectors that changed cluster."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["numbers"], batch["hashes"]
            if previous:
                yield from _compute_block_sums(
                    batch, *centroids.moves_since(previous, *points)
                )
            else:
                yield from _compute_block_sums(
                    batch, centroids.nearest(*points), np.ones(len(batch))
                )

    sums_df = vectors_df.mapInArrow(
        aggregate_partition, "cluster long, slot long, text string, amount double"
    )
    sums_df = sums_df.groupBy("cluster", "slot", "text").agg(
        F.sum("amount").alias("amount")
    )
    mode_hash = F.expr("min_by(xxhash64(text), struct(-amount, text))")
    totals = np.zeros((len(centroids.means), 3 + centroids.means.shape[1]))
    modes = centroids.modes.copy()
    for cluster, slot, amount, mode in (
        sums_df.groupBy("cluster", "slot").agg(F.max("amount"), mode_hash).collect()
    ):
        if slot < 0:
            modes[cluster, ~slot] = mode
        else:
            totals[cluster, slot] = amount
    n_vectors, n_reassigned, n_rows = totals.T[:3]
    means = np.divide(
        totals[:, 3:],
        n_rows[:, None],
        out=centroids.means.copy(),
        where=n_rows[:, None] > 0,
    )
    return (
        Centroids(means, modes, centroids.gamma),
        n_reassigned.sum() / n_vectors.sum(),
    )


def _run_until_converged(
    vectors_df: DataFrame, initial: Centroids, max_iterations: int, tolerance: float
) -> tuple[Centroids, Centroids]:
    """Return the centroids used for the final assignment and the centroids recomputed from that assignment."""
    previous, (current, _) = initial, _update_centroids(vectors_df, initial, None)
    for _ in range(max_iterations - 1):
        updated, reassigned_fraction = _update_centroids(vectors_df, current, previous)
        if reassigned_fraction <= tolerance:
            return previous, current
        previous, current = current, updated
    log.warning("k-prototypes had not settled after %d steps", max_iterations)
    return previous, current


def k_prototypes(
    df: DataFrame,
    features: Features,
    key: str = "row_id",
    k: int = DEFAULT_N_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = CONVERGENCE_TOLERANCE,
    seed: int = SEED,
    init: str = "random",
) -> DataFrame:
    """Return ``cluster``, centroid ``distance`` and ``gamma`` for every row whose numeric features are all finite.

    ``gamma`` is half the mean standard deviation of the numeric features. The initial centroids are k random vectors
    or, if ``init`` is 'cao', the rows chosen by ``select_density_centroids``, padded to k with random vectors.
    The algorithm converges once the fraction of vectors that change cluster is at most ``tolerance``.
    """
    if init not in INIT_METHODS or (init == "cao" and not features.categories):
        raise ValueError(
            f"init must be one of {INIT_METHODS}, and 'cao' needs categories"
        )
    if features.numeric:
        df = df.where(has_complete_features(Features(features.numeric)))
        stddev_df = aggregate_per_column(
            df, features.numeric, deviation="stddev_pop(value)"
        )
        gamma = stddev_df.select(F.avg("deviation") / 2).collect()[0][0]
    else:
        gamma = 1.0
    points_df = df.select(key, *_point_columns(features))
    vectors_df = points_df.groupBy("numbers", "texts", "hashes").agg(
        F.count("*").alias("copies")
    )
    vectors_df = vectors_df.repartition(
        get_shuffle_partitions(df.sparkSession), "numbers", "hashes"
    )
    vectors_df = checkpoint_and_coalesce(vectors_df, MIN_POINTS_PER_TASK)
    schema = f"{points_df.select(key).schema.toDDL()}, cluster int, distance double"
    seeds = (
        sample_rows(vectors_df, ["numbers", "hashes"], k, seed).drop("copies").collect()
    )
    if init == "cao":
        keys = [
            centroid.key
            for centroid in select_density_centroids(
                aggregate_category_combinations(df, features.categories, key), k
            )
        ]
        selected_rows = (
            points_df.where(F.col(key).isin(keys)).dropDuplicates([key]).collect()
        )
        density_seeds = [
            row[1:] for row in sorted(selected_rows, key=lambda row: keys.index(row[0]))
        ]
        seeds = [
            *density_seeds,
            *(row for row in seeds if tuple(row) not in density_seeds),
        ][:k]
    if not seeds:
        return df.sparkSession.createDataFrame([], f"{schema}, gamma double")
    numbers, _, hashes = zip(*seeds)
    initial = Centroids(np.array(numbers), np.array(hashes), gamma)
    assignment_centroids, final_centroids = _run_until_converged(
        vectors_df, initial, max_iterations, tolerance
    )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = assignment_centroids.nearest(batch["numbers"], batch["hashes"])
            distance = final_centroids.distance(
                batch["numbers"], batch["hashes"], cluster
            )
            yield pa.record_batch(
                {
                    key: batch[key],
                    "cluster": cluster.astype(np.int32),
                    "distance": distance,
                }
            )

    return (
        points_df.drop("texts")
        .mapInArrow(assign_clusters, schema)
        .withColumn("gamma", F.lit(gamma))
    )
