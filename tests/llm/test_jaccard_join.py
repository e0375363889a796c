import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabloop.llm import shingle_profiles
from tabloop.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tabloop.llm.signature_tree import SimilarityTraversal, build_tree, make_leaves
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_docs_df,
    apply_random_edits,
    shingles,
    brute_force_components,
    with_conflicting_columns,
    words,
)
from tests.support import frame, collect_sorted_tuples


def expected_components(sets):
    def are_similar(a, b):
        return 0 < 3 * len(sets[a] | sets[b]) <= 4 * len(sets[a] & sets[b])

    return brute_force_components(range(len(sets)), are_similar)


def run_traversal(sets):
    leaves = make_leaves(
        [np.array(sorted(shingle_set)) for shingle_set in sets],
        list(map(len, sets)),
        range(len(sets)),
    )
    traversal = SimilarityTraversal(3, 4)
    traversal.within(build_tree(leaves))
    return traversal


@given(st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=25))
def test_dual_tree_traversal_matches_brute_force_components(sets):
    assert {n: n for n in range(len(sets))} | dict(
        run_traversal(sets).links()
    ) == expected_components(sets)


@pytest.mark.parametrize(
    "n_common", [10, 90], ids=["shared_boilerplate", "near_copies"]
)
def test_traversal_visit_count_is_near_linear(n_common):
    sets = [
        {*range(n_common), *range(100 * n, 100 * n + 100 - n_common)}
        for n in range(1, 1_001)
    ]
    traversal = run_traversal(sets)
    assert (
        len(traversal.links()) == (999 if n_common == 90 else 0)
        and traversal.n_visits < 8_000
    )


@pytest.mark.parametrize("tile_shingles", [1_000, 100_000])
def test_jaccard_components_match_brute_force(
    spark, request, monkeypatch, tile_shingles
):
    """A third of the documents are variants of one document, and many others consist mostly of shared boilerplate."""
    if tile_shingles == 1_000:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(shingle_profiles, "BLOCK_BYTES", 30_000)
        monkeypatch.setattr(shingle_profiles, "MAX_FAN_OUT", 3)
    rng = random.Random(7)
    base_doc, boilerplate, long_doc, chain = (
        words(rng, size) for size in (80, 40, 30_000, 150)
    )
    bodies = [
        apply_random_edits(rng, base_doc, rng.choice([0, 1, 2, 3, 4]))
        for _ in range(100)
    ]
    bodies += [boilerplate + words(rng, rng.randint(4, 40)) for _ in range(80)]
    bodies += [chain[start : start + 50] for start in range(0, 100, 5)]
    bodies += [
        long_doc,
        apply_random_edits(rng, long_doc, 500),
        long_doc[:15_000],
        long_doc[:8],
        long_doc[:7],
        long_doc[:4],
        long_doc[:4],
        long_doc[3::-1],
    ]
    bodies += [words(rng, rng.randint(1, 9)) for _ in range(60)]
    texts = [
        *map(" ".join, bodies),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\tHello  World\x0b",
        "hello world",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    sets = [shingles((text or "").encode().lower().split(), 5) for text in texts]
    result_df = jaccard_components(
        make_docs_df(spark, texts), tile_shingles=tile_shingles
    )
    assert collect_sorted_tuples(result_df) == [
        (n, len(sets[n]), root) for n, root in expected_components(sets).items()
    ]


def test_keeps_one_id_per_component_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (3, None),
        (4, None),
        (5, "c"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows, DOCS_SCHEMA), "component_id", "n_shingles"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, collect_sorted_tuples(deduped_df, "doc_id")) == (
        docs_df.columns,
        [(1,), (1,), (3,), (4,), (5,)],
    )
    assert_extra_columns_preserved(deduped_df, docs_df)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_docs_df(spark, [])).collect() == []
