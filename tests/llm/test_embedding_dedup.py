import math

import numpy as np
import pytest

from tabloop.llm.embedding_dedup import dedup_embeddings
from tabloop.llm.quantised import QuantisedVectors, iter_candidate_pairs, l2_normalise
from tabloop.llm.sphere_regions import assign_regions, candidate_region_mask
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support import frame, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("dimension", [2, 64, 1_500])
def test_quantised_bound_keeps_all_similar_pairs_and_prunes_distant_pairs(dimension):
    rng = np.random.default_rng(dimension)
    noise = rng.standard_t(2, size=(1_200, dimension))
    unit_vectors = l2_normalise(
        l2_normalise(noise[:1]) + rng.uniform(0, 0.7, (1_200, 1)) * l2_normalise(noise)
    )
    candidate_counts = np.zeros((1_200, 1_200), int)
    for pairs in iter_candidate_pairs(QuantisedVectors.of(unit_vectors), None, 0.9):
        np.add.at(candidate_counts, pairs, 1)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    assert (candidate_counts[cosines >= 0.9] == 1).all() and not candidate_counts[
        cosines < 0.75
    ].any()


@pytest.mark.parametrize("block_rows", [40, 1_000])
def test_neighbour_counts_and_components_match_brute_force(spark, request, block_rows):
    """A third of the vectors are exact or noisy copies of one vector, and some pairs are just above or below the threshold."""
    if block_rows == 40:
        request.getfixturevalue("no_broadcasts")
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(120, 16)))
    vectors += [
        vectors[0] + rng.choice([0, 0.1, 0.5]) * rng.normal(size=16) for _ in range(90)
    ]
    for angle in map(math.acos, [0.9 + 1e-9, 0.9 - 1e-9] * 8):
        a, b = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
        vectors += [
            math.cos(step * angle) * a + math.sin(step * angle) * b for step in range(4)
        ]
    vectors = rng.permutation(vectors)
    adjacency = (vectors @ vectors.T) / np.outer(
        *[np.linalg.norm(vectors, axis=1)] * 2
    ) >= 0.9
    components = brute_force_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    result_df = dedup_embeddings(
        frame(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA),
        block_rows=block_rows,
    )
    assert collect_sorted_tuples(result_df) == [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in components.items()
    ]


@pytest.mark.parametrize(
    ("dimension", "threshold"), [(2, 0.999), (2, -0.5), (3, 0.9), (5, 0.7)]
)
def test_pruned_regions_contain_no_similar_pairs(dimension, threshold):
    rng = np.random.default_rng(dimension)
    unit_vectors, pivots = (
        l2_normalise(rng.normal(size=(count, dimension))) for count in (2_000, 25)
    )
    regions, angles = assign_regions(unit_vectors, pivots)
    region_ids, region_index = np.unique(regions, return_inverse=True)
    min_angles, max_angles = (
        np.array([agg(angles[regions == region_id]) for region_id in region_ids])
        for agg in (np.min, np.max)
    )
    pivot_angles = np.arccos(
        (pivots[region_ids % 25] @ pivots[region_ids % 25].T).clip(-1, 1)
    )
    is_candidate = np.array(
        [
            candidate_region_mask(i, pivot_angles[i], min_angles, max_angles, threshold)
            for i in range(len(region_ids))
        ]
    )
    left, right = np.nonzero(unit_vectors @ unit_vectors.T >= threshold)
    assert (
        is_candidate[region_index[left], region_index[right]].all()
        and not is_candidate.all()
    )


@pytest.mark.parametrize(("dimension", "spread"), [(3, 0.5), (32, 0.33)])
def test_prunes_most_tiles_without_missing_similar_pairs(
    spark, caplog, dimension, spread
):
    """The input has 30 clusters, which overlap in the 3D case, plus some outliers."""
    rng = np.random.default_rng(dimension)
    centres = rng.normal(size=(30, dimension))[rng.integers(30, size=1_500)]
    vectors = np.vstack([rng.normal(centres, spread), rng.normal(size=(60, dimension))])
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9
    components = brute_force_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    with caplog.at_level("INFO", "tabloop.llm.embedding_dedup"):
        result_df = dedup_embeddings(
            frame(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA),
            block_rows=30,
        )
    assert collect_sorted_tuples(result_df) == [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in components.items()
    ]
    [(_, percent_pruned)] = [
        record.args for record in caplog.records if "pivots" in record.msg
    ]
    assert percent_pruned > 60


def test_invalid_vectors_match_nothing_and_null_or_duplicate_ids_are_counted(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    valid_rows = [
        (None, [1.0, 0.0]),
        (21, [1e300, 0.0]),
        (21, [1e300, 0.0]),
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    df = frame(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (24, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    df = with_conflicting_columns(
        df.selectExpr("*", "if(vec_id = 24, 1, null) as topic"),
        "kept",
        "vector",
        "content",
    )
    assert collect_sorted_tuples(dedup_embeddings(df, within=["topic"])) == [
        (None, 3, 21, False),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *[
            (21, 3, 21, True),
            (21, 3, 21, True),
            (22, 3, 21, False),
            (23, 0, 23, True),
            (24, 0, 24, True),
        ],
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_embeddings(frame(spark, [], VECTORS_SCHEMA)).collect() == []
