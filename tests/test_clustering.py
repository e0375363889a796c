from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tabloop.ml.density_seeds import (
    aggregate_category_combinations,
    select_density_centroids,
    density_report,
)
from tabloop.ml.prototypes import Centroids, k_prototypes
from tabloop.problems import Features
from tests.support import frame, to_pandas, collect_sorted_tuples

MIXED_FEATURES = Features.of(["x", "y"], ["c"])
SCHEMA = "row_id long, c string, x double, y double"


def test_nearest_centroid_is_numerically_stable_with_large_feature_values():
    rng = np.random.default_rng(0)
    means, numeric_values = (rng.normal(size=(n, 3)) for n in (100, 2_000))
    means[::2, 0] = numeric_values[::2, 0] = 2.0**32
    modes, hashes = (rng.integers(3, size=(n, 2)) for n in (100, 2_000))
    distances = ((numeric_values[:, None] - means) ** 2).sum(axis=2) + 0.5 * (
        hashes[:, None] != modes
    ).sum(axis=2)
    assignments = Centroids(means, modes, gamma=0.5).nearest(
        pa.array(numeric_values.tolist()), pa.array(hashes.tolist())
    )
    assert (assignments == distances.argmin(axis=1)).all()


@pytest.mark.parametrize(
    ("shift", "searched_again"), [(0.0, 0.1), (0.01, 0.3), (1.0, 1.0)]
)
def test_reassignments_match_two_full_searches_with_less_work(
    monkeypatch, shift, searched_again
):
    rng = np.random.default_rng(3)
    original_search = Centroids._search
    search_sizes = []
    means, numeric_values = (rng.normal(size=(n, 3)) for n in (20, 5_000))
    modes, hashes = (rng.integers(3, size=(n, 2)) for n in (20, 5_000))
    previous_centroids = Centroids(means, modes, 0.05)
    points = (pa.array(numeric_values.tolist()), pa.array(hashes.tolist()))
    centroids = Centroids(
        means + shift * rng.normal(size=means.shape),
        np.vstack([modes[0] + 1, modes[1:]]),
        0.05,
    )
    current_clusters = centroids.nearest(*points)
    previous_clusters = previous_centroids.nearest(*points)
    monkeypatch.setattr(
        Centroids,
        "_search",
        lambda self, *args: search_sizes.append(len(args[0]))
        or original_search(self, *args),
    )
    clusters, reassigned = centroids.moves_since(previous_centroids, *points)
    assert (
        (clusters == current_clusters).all()
        and (reassigned == (current_clusters != previous_clusters)).all()
        and reassigned.any()
    )
    assert sum(search_sizes) <= (1 + searched_again) * len(numeric_values)


def test_centroids_equal_cluster_means_and_modes(spark):
    rng = np.random.default_rng(1)
    vectors = [
        (rng.choice(["u", "v", "", None]), *rng.normal(size=2)) for _ in range(300)
    ]
    rows = [*vectors, *vectors[:1] * 150, ("u", float("inf"), 0.0)]
    rows = frame(spark, [(n, *row) for n, row in enumerate(rows)], SCHEMA)
    result = to_pandas(k_prototypes(rows.repartition(3), MIXED_FEATURES, k=6)).merge(
        to_pandas(rows)
    )
    assert len(result) == 450
    [gamma] = set(result.gamma)
    assert gamma == pytest.approx(result[["x", "y"]].std(ddof=0).mean() / 2)

    result["c"] = result.c.map(lambda text: "" if text is None else f"={text}")
    distances = {
        cluster: (result.x - members.x.mean()) ** 2
        + (result.y - members.y.mean()) ** 2
        + gamma * (result.c != members.c.mode()[0])
        for cluster, members in result.groupby("cluster")
    }
    assert np.allclose(
        result.distance,
        [distances[cluster][index] for index, cluster in result.cluster.items()],
    )
    result["is_settled"] = (
        result.distance <= np.min(list(distances.values()), axis=0) + 1e-9
    )
    distinct = result.drop_duplicates(["c", "x", "y", "cluster"])
    assert len(distinct) == 300 and distinct.is_settled.mean() >= 0.98


def test_each_distinct_vector_gets_own_cluster_when_fewer_than_k(spark):
    df = frame(
        spark, [(0, "u", 1.0, 1.0), (1, None, 3.0, 1.0), (2, "u", 1.0, 1.0)], SCHEMA
    )
    result = to_pandas(k_prototypes(df, MIXED_FEATURES))
    assert (set(result.cluster), set(result.distance)) == ({0, 1}, {0.0})


def brute_force_densest(vectors, k):
    value_counts = [Counter(column) for column in zip(*vectors)]
    selected, min_distances = [], [len(value_counts)] * len(vectors)
    while len(selected) < k and any(min_distances):
        scores = [
            distance * sum(counts[value] for counts, value in zip(value_counts, row))
            for distance, row in zip(min_distances, vectors)
        ]
        selected.append(best := scores.index(max(scores)))
        min_distances = [
            min(distance, sum(a != b for a, b in zip(row, vectors[best])))
            for distance, row in zip(min_distances, vectors)
        ]
    return selected


@pytest.mark.parametrize(("k", "shortlist"), [(12, 6), (500, 2_000)])
def test_density_centroids_match_brute_force(spark, k, shortlist):
    rng = np.random.default_rng(3)
    vectors = rng.choice(
        [None, "", "it's", "U", "u"], (300, 3), p=[0.4, 0.3, 0.1, 0.1, 0.1]
    ).tolist()
    df = frame(
        spark,
        [(n, *row) for n, row in enumerate(vectors)],
        "id long, a string, b string, c string",
    )
    centroids = select_density_centroids(
        aggregate_category_combinations(df.repartition(3), "abc", "id"), k, shortlist
    )
    assert [centroid.key for centroid in centroids] == brute_force_densest(vectors, k)


def test_k_prototypes_supports_cao_initialization(spark):
    df = frame(
        spark,
        [(n, c, n % 2 * 1.0, 0.0) for n, c in enumerate("u" * 97 + "vvw")],
        SCHEMA,
    )
    clustered_df = k_prototypes(df, Features.of([], ["c"]), k=2, init="cao").join(
        df, "row_id"
    )
    assert collect_sorted_tuples(clustered_df.select("c", "cluster").distinct()) == [
        ("u", 0),
        ("v", 1),
        ("w", 0),
    ]
    assert (
        k_prototypes(df, MIXED_FEATURES, k=5, init="cao")
        .select("cluster")
        .distinct()
        .count()
        == 5
    )
    assert density_report(df.limit(0), ["c"], "row_id", 3).collect() == []
